"""The dictionary that maps metric names, tag keys and tag values to UIDs and back."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.tags import series_key
from windrow.operators.skew import lookup_join
from windrow.sources.schemas import UID_CELLS
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast

# The column family of dictionary entries, and the qualifiers for the three kinds of entry.
ENTRY_FAMILY = "id"
METRICS, TAG_KEYS, TAG_VALUES = KINDS = ("metrics", "tagk", "tagv")

# Reject reason for a malformed key, as opposed to a valid key with an unknown UID.
BAD_KEY = "bad_key"


class Dictionary:
    """A UID lookup table. It grows with the data, so it is joined rather than collected."""

    def __init__(self, uid_cells: DataFrame):
        self._cells = UID_CELLS.check(uid_cells)

    @cached_property
    def entries(self) -> DataFrame:
        """The ``kind, name, uid`` entries, excluding reverse mappings, counters and corrupt rows."""
        return _parse_entries(self._cells)

    @cached_property
    def names(self) -> DataFrame:
        """The ``kind, uid, name`` reverse lookup, using the smallest name if a UID has several."""
        return self.entries.groupBy("kind", "uid").agg(F.min("name").alias("name"))

    @cached_property
    def _fits(self) -> bool:
        return fits_broadcast(self.entries)

    def find(self, names: Iterable[str]) -> dict[tuple[str, str], bytes]:
        """Return the UIDs of a few names, keyed by ``(kind, name)``, using one filtered scan."""
        matching_cells = self._cells.where(
            F.col("row_key").isin([name.encode() for name in names])
        )
        return {
            (kind, name): bytes(uid)
            for kind, name, uid in _parse_entries(matching_cells).collect()
        }

    def search(
        self, names: Sequence[str] = (), patterns: Sequence[str] = ()
    ) -> DataFrame:
        """Return entries whose name is in ``names`` or fully matches a regex in ``patterns``."""
        name = F.col("name")
        matches_pattern = F.lit(False)
        for pattern in patterns:
            matches_pattern |= name.rlike(rf"\A(?:{pattern})\z")
        match_flags = {"by_name": name.isin(list(names)), "by_pattern": matches_pattern}
        return self.entries.withColumns(match_flags).where(
            F.col("by_name") | F.col("by_pattern")
        )

    def with_uid(
        self, df: DataFrame, kind: str, name_col: str, uid_col: str
    ) -> DataFrame:
        """Add ``uid_col`` by looking up the names in ``name_col``; null for an unknown name."""
        return self._translate(
            df, self.entries, kind, {"name": name_col, "uid": uid_col}, on=name_col
        )

    def with_uids(self, df: DataFrame) -> DataFrame:
        """Add ``uid`` by looking up each row's ``kind`` and ``name``; null for an unknown name."""
        return self._look_up(df, self.entries, ["kind", "name"])

    def with_name(
        self, df: DataFrame, kind: str, uid_col: str, name_col: str
    ) -> DataFrame:
        """Add ``name_col`` by looking up the UIDs in ``uid_col``; null for an unknown UID."""
        return self._translate(
            df, self.names, kind, {"name": name_col, "uid": uid_col}, on=uid_col
        )

    def name_series(self, series: DataFrame) -> DataFrame:
        """Add ``metric``, ``tags``, ``series_key`` and ``fault`` to distinct ``series_id`` rows.

        ``fault`` is the reason a series cannot be fully resolved, or null on success. Names are
        looked up once per series, which is much cheaper than once per cell.
        """
        uids = layout.split_bytes(F.col("series_id"), layout.UID_BYTES)
        exploded = series.select("*", F.posexplode(uids).alias("position", "uid"))
        exploded = exploded.withColumn("kind", uid_kind(F.col("position")))
        ordered_names = F.sort_array(F.collect_list(F.struct("position", "name")))[
            "name"
        ]
        resolved = (
            self._look_up(exploded, self.names, ["kind", "uid"])
            .groupBy(*series.columns)
            .agg(ordered_names.alias("names"))
            .select(
                *series.columns,
                F.col("names")[0].alias("metric"),
                F.filter("names", lambda _, i: i % 2 == 1).alias("keys"),
                F.filter("names", lambda _, i: (i > 0) & (i % 2 == 0)).alias("values"),
            )
        )
        tags = F.when(F.isnull("fault"), F.map_from_arrays("keys", "values"))
        return (
            resolved.withColumn("fault", _lookup_reject_reason())
            .withColumn("tags", tags)
            .withColumn(
                "series_key", F.when(F.isnull("fault"), series_key(F.col("tags")))
            )
            .drop("keys", "values")
        )

    def _translate(
        self,
        df: DataFrame,
        table: DataFrame,
        kind: str,
        renames: dict[str, str],
        on: str,
    ) -> DataFrame:
        columns = [F.col(old).alias(new) for old, new in renames.items()]
        kind_entries = table.where(F.col("kind") == kind).select(*columns)
        return self._look_up(df, kind_entries, [on])

    def _look_up(self, df: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
        """Left-join dictionary entries, pruning them with a semi-join if too large to broadcast.

        Looking up a few rows therefore scans the dictionary once and never shuffles it, whatever
        its size.
        """
        if self._fits:
            return lookup_join(df, table, on, "left", fits=True)
        df = checkpoint(df)
        referenced_entries = lookup_join(
            table, df.select(*on).distinct(), on, "left_semi"
        )
        return lookup_join(df, checkpoint(referenced_entries), on, "left")


def uid_kind(position: Column) -> Column:
    """Map a UID's position in a series id to its kind: metric, then alternating keys and values."""
    return (
        F.when(position == 0, METRICS)
        .when(position % 2 == 1, TAG_KEYS)
        .otherwise(TAG_VALUES)
    )


def _parse_entries(uid_cells: DataFrame) -> DataFrame:
    name = F.col("row_key").cast("string")
    return uid_cells.where(
        (F.col("family") == ENTRY_FAMILY)
        & F.col("qualifier").isin([kind.encode() for kind in KINDS])
        & (F.length("value") == layout.UID_BYTES)
        & F.is_valid_utf8(name)
    ).select(
        F.col("qualifier").cast("string").alias("kind"),
        name.alias("name"),
        F.col("value").alias("uid"),
    )


def _lookup_reject_reason() -> Column:
    return (
        F.when(
            ~layout.has_distinct_keys(layout.series_tag_bytes(F.col("series_id"))),
            BAD_KEY,
        )
        .when(F.isnull("metric"), "unknown_metric")
        .when(F.exists("keys", F.isnull), "unknown_tagk")
        .when(F.exists("values", F.isnull), "unknown_tagv")
    )
