"""Best-fit-decreasing bin packing (Johnson, 1973) over a histogram of sizes.

Items of the same size are interchangeable, and the best-fit bin stays the best fit until no more of them fit. Each step
therefore assigns a batch of items, with exactly the same result as assigning them one at a time. Running time depends
on the number of distinct sizes and bins, not on the number of items.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# (size, item count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]
# (free space, bin id)
Bin = tuple[int, int]


class _Node(NamedTuple):
    left: "_Node | None"
    key: Bin
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    """Build a node from two subtrees, applying an AVL rotation if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, Bin | None]:
    if node is None:
        return None, None
    if node.key[0] < size:
        right, best_fit = _pop_best_fit(node.right, size)
        return _rebalance(node.left, node.key, right) if best_fit else node, best_fit
    left, best_fit = _pop_best_fit(node.left, size)
    if best_fit:
        return _rebalance(left, node.key, node.right), best_fit
    right, successor = _pop_best_fit(node.right, size)
    return _rebalance(node.left, successor, right) if successor else node.left, node.key


class OpenBins:
    """AVL tree of open bins, ordered by free space and then by bin id."""

    def __init__(self):
        self.root: _Node | None = None

    def add(self, free_space: int, bin_id: int) -> None:
        self.root = _insert(self.root, (free_space, bin_id))

    def pop_tightest(self, size: int) -> Bin | None:
        """Remove and return the bin with the least free space that fits ``size``, or None if no bin does."""
        self.root, best_fit = _pop_best_fit(self.root, size)
        return best_fit


class BinAssignment(NamedTuple):
    """Assignment of the items of one ``size``, from ``first`` (inclusive) to ``stop`` (exclusive), to one ``bin``."""

    size: int
    first: int
    stop: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[BinAssignment]:
    """Assign all items to bins. Bins are numbered as they are opened, and an oversized item gets its own bin.

    Each assignment either exhausts a size or at least halves its bin's free space, so there are few per bin.
    """
    bins, n_bins = OpenBins(), 0
    for size, count in histogram:
        size, count, n_assigned = int(size), int(count), 0
        while n_assigned < count:
            free_space, bin_id = bins.pop_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_items = min(count - n_assigned, free_space // size) if size else count
            yield BinAssignment(size, n_assigned, n_assigned + n_items, bin_id)
            bins.add(free_space - n_items * size, bin_id)
            n_bins = max(n_bins, bin_id + 1)
            n_assigned = n_assigned + n_items


def _capacity_lower_bound(histogram: Histogram, n_bins: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    total = sum(int(size) * int(count) for size, count in histogram)
    for size, count in histogram:
        if int(size) * n_bins <= total:
            break
        total = total - int(size) * int(count)
        n_bins = n_bins - int(count)
    return max(1, -(-total // n_bins))


def find_bin_capacity(histogram: Histogram, n_bins: int) -> int:
    """Find a capacity that fits the items in ``n_bins``. One less would need another bin or be too small for an item.

    Uses the MULTIFIT search of Coffman, Garey and Johnson, "An Application of Bin-Packing to Multiprocessor Scheduling"
    (1978). With many small items the slack is tiny, so an exponential search from zero precedes the binary search.
    """
    lower_bound = _capacity_lower_bound(histogram, n_bins)

    def fits(slack: int) -> bool:
        return all(
            assignment.bin < n_bins
            for assignment in best_fit_decreasing(histogram, lower_bound + slack)
        )

    low = high = 0
    while not fits(high):
        low, high = high + 1, 2 * high + 1
    return lower_bound + bisect_left(range(high), True, low, key=fits)
