"""Table metadata stored in version files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from smeltery.warehouse.buckets import BucketLayout

# The source batch number, or numbers, of a write.
Batch = int | Sequence[int]


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table.

    Attributes:
        layout: The most recent version number that required new catalog entries.
        mode: The write mode that the table is laid out for.
        origin: Identifies the full load the rows derive from, across merges and compactions.
        source: A writer-supplied description of that load's input.
        applied: The batches applied since that load, as inclusive ``[start, end]`` ranges.
        batch: The most recently applied batch, which is not necessarily the highest.
    """

    number: int = 0
    layout: int = 0
    mode: str = "drop"
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    buckets: BucketLayout | None = None
    origin: str = ""
    source: str = ""
    applied: list[list[int]] = field(default_factory=list)
    batch: int | None = None

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize a version from the contents of a version file."""
        fields = json.loads(text)
        return cls(
            **{
                **fields,
                "buckets": fields["buckets"] and BucketLayout(**fields["buckets"]),
            }
        )

    def to_json(self) -> str:
        """Serialize this version to JSON for its version file."""
        return json.dumps(asdict(self))

    @property
    def batches(self) -> list[int]:
        """The applied batch numbers in ascending order."""
        return [batch for start, end in self.applied for batch in range(start, end + 1)]

    def having_applied(self, batch: Batch) -> Version:
        """Return a copy with the given batch or batches marked as applied."""
        batches = [batch] if isinstance(batch, int) else batch
        merged_ranges = []
        for start, end in sorted(
            [*self.applied, *([number, number] for number in batches)]
        ):
            if merged_ranges and start <= merged_ranges[-1][1] + 1:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
            else:
                merged_ranges.append([start, end])
        return replace(
            self, applied=merged_ranges, batch=max(batches, default=self.batch)
        )
