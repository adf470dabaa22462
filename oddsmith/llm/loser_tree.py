"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any


def merge_order(runs: Sequence[Iterable[Any]]) -> Iterator[int]:
    """Yield the source run index of each key in merged order. Ties go to the earlier run.

    Each internal node stores the loser of its comparison. Advancing the winning run therefore only
    updates the path from its leaf to the root, at one comparison per level.
    """
    cursors = [iter(run) for run in runs]

    def advance(run_index: int) -> tuple[bool, Any, int]:
        for key in cursors[run_index]:
            return False, key, run_index
        return True, None, run_index

    if not cursors:
        return
    n_runs = len(cursors)
    losers: list[Any] = [None] * n_runs
    winners = [*losers, *map(advance, range(n_runs))]
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1]
    while True:
        exhausted, _, run_index = winner
        if exhausted:
            return
        yield run_index
        winner = advance(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
