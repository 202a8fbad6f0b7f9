"""Partition lengths into windows of near-equal load using the largest differencing method.

Each length starts as its own partial partition. The two partitions with the largest spread between
maximum and minimum load are merged, pairing the heaviest windows of one with the lightest of the
other, until one remains. See Karmarkar and Karp, "The differencing method of set partitioning", 1982.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window's total load and the indices of the lengths assigned to it.
Window = tuple[int, list[int]]


def partition_lengths(lengths: Sequence[int], windows: int) -> list[Window]:
    """Partition positive lengths into at most ``windows`` balanced windows.

    A partial partition is a heap of its non-empty windows only, so merge cost scales with the smaller side.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heaviest windows on each side pair with the empty windows on the other. The rest must be merged.
        num_merges = max(len(larger) + len(smaller) - windows, 0)
        smaller.sort()
        lightest = [heappop(larger) for _ in range(num_merges)]
        merged = [
            (load + other_load, indices + other_indices)
            for (load, indices), (other_load, other_indices) in zip(
                lightest[::-1], smaller
            )
        ]
        for window in merged + smaller[num_merges:]:
            heappush(larger, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    return partitions[0][3] if partitions else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths into windows without exceeding ``capacity`` and return the indices in each window.

    The window count starts at its lower bound and grows by doubling steps until all windows fit.
    A binary search over the last step then reduces the count.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be between 1 and {capacity}")

    def try_pack(num_windows: int) -> list[Window] | None:
        windows = partition_lengths(lengths, num_windows)
        return windows if all(load <= capacity for load, _ in windows) else None

    num_windows, step = -(-sum(lengths) // capacity), 1
    low = num_windows - 1
    while (best := try_pack(num_windows)) is None:
        low, num_windows, step = num_windows, num_windows + step, 2 * step
    while (mid := (low + num_windows) // 2) > low:
        if candidate := try_pack(mid):
            best, num_windows = candidate, mid
        else:
            low = mid
    return sorted(sorted(indices) for _, indices in best)
