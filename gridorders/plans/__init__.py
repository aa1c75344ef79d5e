"""The two service-order reports and their pipeline stages."""
