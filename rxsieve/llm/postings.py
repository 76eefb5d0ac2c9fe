"""Union and difference of sorted lists of distinct ids, using galloping search (Demaine, López-Ortiz and Munro, 2000).

Each run of ids that does not interleave with the other lists is located in logarithmic time and copied as one slice.
The cost therefore depends on how much the lists interleave, and merging a short list into a long one is very cheap.
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush


def galloping_search(ids: Sequence[int], target: int, start: int) -> int:
    """Return the first index from ``start`` whose id is at least ``target``, by doubling the step and then bisecting."""
    end, step = start, 1
    while end < len(ids) and ids[end] < target:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, target, start, min(end, len(ids)))


def union(*lists: Sequence[int]) -> list[int]:
    """Return the sorted union. Each step copies from the list with the smallest head, up to the next smallest head."""
    heap = [(ids[0], list_index, 0) for list_index, ids in enumerate(lists) if ids]
    heapify(heap)
    merged: list[int] = []
    while heap:
        head, list_index, start = heappop(heap)
        ids = lists[list_index]
        end = galloping_search(ids, heap[0][0], start + 1) if heap else len(ids)
        merged += ids[start + 1 if merged and merged[-1] == head else start : end]
        if end < len(ids):
            heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: Sequence[int], excluded_ids: Sequence[int]) -> list[int]:
    """Return the ``ids`` not in ``excluded_ids``, alternately advancing each list to the other's current id."""
    result: list[int] = []
    pos = excluded_pos = 0
    while pos < len(ids) and (
        excluded_pos := galloping_search(excluded_ids, ids[pos], excluded_pos)
    ) < len(excluded_ids):
        end = galloping_search(ids, excluded_ids[excluded_pos], pos)
        result += ids[pos:end]
        pos = (
            end + 1
            if end < len(ids) and ids[end] == excluded_ids[excluded_pos]
            else end
        )
    result += ids[pos:]
    return result
