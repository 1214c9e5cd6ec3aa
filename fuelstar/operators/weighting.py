"""Member weights: the small reference table that turns member readings into regional means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The weights are a dimension (reporting areas x regions). They are shipped to the
# tasks inside the plan, so their size is checked before they are read.
MAX_WEIGHT_ROWS = 50_000


@dataclass(frozen=True)
class Weights:
    """(region_code, member, weight) rows, one per region and member."""

    rows: tuple[tuple[str, str, int], ...]

    @property
    def regions(self) -> list[str]:
        return sorted({r for r, _, _ in self.rows})

    @property
    def members(self) -> list[str]:
        return sorted({m for _, m, _ in self.rows})

    def by_member(self) -> dict[str, list[tuple[str, int]]]:
        out: dict[str, list[tuple[str, int]]] = {}
        for region, member, weight in self.rows:
            out.setdefault(member, []).append((region, weight))
        return out

    def by_region(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        for region, member, _ in self.rows:
            out.setdefault(region, []).append(member)
        return {r: sorted(ms) for r, ms in out.items()}


def load_weights(area_weights: DataFrame, max_rows: int = MAX_WEIGHT_ROWS) -> Weights:
    """Read the weights table after checking that it is a bounded dimension."""
    rows = (
        area_weights.where("region_code is not null and member is not null and weight is not null")
        .dropDuplicates(["region_code", "member"])
        .select("region_code", "member", "weight")
        .limit(max_rows + 1)
        .collect()
    )
    if len(rows) > max_rows:
        raise ValueError(
            f"area_weights has more than {max_rows} rows; it is expected to be a small dimension table"
        )
    return Weights(tuple(sorted((r.region_code, r.member, int(r.weight)) for r in rows)))
