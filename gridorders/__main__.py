"""Entry point for `python -m gridorders` and for `spark-submit`."""

from gridorders.cli import main

if __name__ == "__main__":
    main()
