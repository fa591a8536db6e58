"""Table partitions, each containing a single run or consecutive runs merged by compaction."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

# Include an older partition in a merge unless it exceeds this multiple of the total size of all newer ones.
# This keeps both the number of rewrites per row and the number of partitions per table logarithmic.
_MERGE_SIZE_RATIO = 2

_MERGED, _FROM = "_merged-", "-from-"


@dataclass(frozen=True)
class Partition:
    """A partition covering the run labels ``first`` through ``last`` (inclusive). ``runs`` is the run count."""

    first: str
    last: str
    runs: int = 1
    merged: bool = False

    @classmethod
    def named(cls, name: str) -> "Partition":
        last, merged_marker, suffix = name.partition(_MERGED)
        run_count, _, first = suffix.partition(_FROM)
        return (
            cls(first, last, int(run_count), True) if merged_marker else cls(name, name)
        )

    @classmethod
    def merging(cls, partitions: Sequence["Partition"]) -> "Partition":
        return cls(
            partitions[0].first,
            partitions[-1].last,
            sum(part.runs for part in partitions),
            True,
        )

    @property
    def name(self) -> str:
        """The partition name, which starts with the last label so that names sort in run order."""
        return (
            f"{self.last}{_MERGED}{self.runs}{_FROM}{self.first}"
            if self.merged
            else self.last
        )

    def holds(self, label: str) -> bool:
        return self.first <= label <= self.last


def select_covering_partitions(
    partitions: Iterable[Partition], after: str | None = None, until: str | None = None
) -> list[Partition]:
    """Return the fewest partitions that cover each run in the range ``(after, until]`` exactly once."""
    partitions = sorted(
        partitions, key=lambda part: (part.first, -part.runs, not part.merged)
    )
    selected: list[Partition] = []
    for part in partitions:
        covered_until = selected[-1].last if selected else after
        if (covered_until is not None and part.last <= covered_until) or (
            until is not None and part.first > until
        ):
            continue
        if (after is None or part.first > after) and (
            until is None or part.last <= until
        ):
            selected.append(part)
        elif (
            sum(part.holds(other.last) for other in partitions if not other.merged)
            < part.runs
        ):
            raise LookupError(
                f"the runs from {part.first} to {part.last} are merged, and can only be read together"
            )
    return selected


def select_partitions_to_merge(
    partitions: Sequence[Partition], sizes: Sequence[int]
) -> Sequence[Partition]:
    """Return the tail of consecutive ``partitions`` to compact: unmerged ones, plus older ones within the size ratio."""
    start = next(
        (index for index, part in enumerate(partitions) if not part.merged),
        len(partitions),
    )
    while 0 < start < len(partitions) and sizes[start - 1] <= _MERGE_SIZE_RATIO * sum(
        sizes[start:]
    ):
        start -= 1
    return partitions[start:]
