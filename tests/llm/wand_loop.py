"""Reference block-max WAND (as published, one cursor move at a time) to test windowed search."""

from bisect import bisect_left, insort
from itertools import accumulate

BLOCK, END = 8, 1 << 62


class Cursor:
    def __init__(self, doc_ids, scores):
        self.documents = [*doc_ids, END]
        self.gains = scores
        self.ceiling = max(scores)
        self.maxima = {
            doc_id // BLOCK: score for score, doc_id in sorted(zip(scores, doc_ids))
        }
        self.at, self.document = 0, doc_ids[0]

    def seek(self, doc_id):
        self.at = bisect_left(self.documents, doc_id, self.at)
        self.document = self.documents[self.at]


def wand_loop(cursors, k):
    """Return the top-k results as sorted (-score, doc_id) pairs."""
    top_k, threshold = [], 1
    while True:
        cursors.sort(key=lambda cursor: cursor.document)
        pivot_idx = bisect_left(
            list(accumulate(cursor.ceiling for cursor in cursors)), threshold
        )
        if pivot_idx == len(cursors) or (pivot := cursors[pivot_idx].document) == END:
            return top_k
        active_cursors = [cursor for cursor in cursors if cursor.document <= pivot]
        if (
            sum(cursor.maxima.get(pivot // BLOCK, 0) for cursor in active_cursors)
            < threshold
        ):
            docs_after_pivot = (
                cursor.document for cursor in cursors[len(active_cursors) :]
            )
            target = min(pivot - pivot % BLOCK + BLOCK, next(docs_after_pivot, END))
        elif cursors[0].document < pivot:
            target = pivot
        else:
            insort(
                top_k,
                (-sum(cursor.gains[cursor.at] for cursor in active_cursors), pivot),
            )
            top_k, target = top_k[:k], pivot + 1
            threshold = 1 - top_k[-1][0] if len(top_k) == k else 1
        for cursor in active_cursors:
            cursor.seek(target)
