"""K-way merge using a loser tree (tournament tree)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs lazily, buffering one item per run. Items must not be ``None``.

    Each internal node stores the run that lost the comparison at that node. After an item is
    yielded, only the path from its run's leaf to the root is updated, with one comparison per
    level. The merge is stable: equal items are yielded in run order.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def precedes(run: int, other: int) -> bool:
        if heads[run] is None or heads[other] is None:
            return heads[other] is None
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    # Node n has children 2n and 2n + 1; the leaf for run r is at index n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
