"""Many-to-few joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name
from tillstar.sources.scratch import materialize

# An as-of join compares a row with at most this many versions.
_PERIOD_DAYS = 32
# The Bloom filter consists of eight-word blocks, and a key sets one bit in each word of its block.
# It grows with the key count to at most about 50 MB, with a false positive rate of about 1% or less
# for up to 25 million keys. Beyond ``_MAX_KEYS`` the rate is too high for it to be worth building.
_BLOCK_WORDS, _KEYS_PER_BLOCK = 8, 40
_MIN_BLOCKS = 1 << 12
_MAX_BLOCKS = 1 << 19
_MAX_KEYS = 1 << 26
# Each task shuffles a full-size partial filter, so keep the task count low.
_FILTER_TASKS = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the source files of ``table`` together fit the session's broadcast threshold.

    Intended for tables with about as many rows as their input or fewer. Spark estimates a join's
    size as the product of its sides, so it would broadcast a million line items in preference to
    stores joined to regions.
    """
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    return total_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per join key.

    Null keys never match. A small ``table`` is broadcast. For a large one, Spark splits a skewed
    key across tasks, but only when both sides come directly from a shuffle that no later step
    reuses, and a ``groupBy`` on the same key before or after the join prevents that. Null-safe
    equality partitions by its own expressions, so the skew join optimization still applies.
    """
    key_aliases = {name: f"_their_{name}" for name in on}
    table = table.withColumnsRenamed(key_aliases)
    if fits_broadcast(table):
        table, template = F.broadcast(table), "`{0}` = `{1}`"
    else:
        template = "`{0}` <=> `{1}` AND `{1}` IS NOT NULL"
    conditions = [
        *(template.format(*names) for names in key_aliases.items()),
        f"({where})",
    ]
    return df.join(table, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def semi_join_batch(
    df: DataFrame, batch: DataFrame, on: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the rows of a large ``df`` whose join key appears in a materialized ``batch``.

    The large table is scanned but not shuffled. If the batch is too large to broadcast, a Bloom
    filter of its keys is applied before the exact, skew-tolerant join. With ``exact=False`` that
    join is skipped, so the result may also include all rows of some false positive keys.
    """
    if not exact:
        return split_by_candidate_keys(df, batch, on)[0]
    keys = batch.select(*on).distinct()
    if not fits_broadcast(keys):
        df, _ = split_by_candidate_keys(df, batch, on)
    return lookup_join(df, keys, on, "left_semi")


def prune_lookup_table(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the rows that may match a materialized ``batch``.

    A table small enough to broadcast is returned unchanged.
    """
    return (
        table
        if fits_broadcast(table)
        else semi_join_batch(table, batch, on, exact=False)
    )


def split_by_candidate_keys(
    df: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join key may be in a materialized ``batch``, and the rest.

    Each result scans ``df`` without shuffling it.
    """
    if fits_broadcast(batch):
        keys = batch.select(*on).distinct()
        return lookup_join(df, keys, on, "left_semi"), lookup_join(
            df, keys, on, "left_anti"
        )
    batch_count = batch.count()
    if batch_count > _MAX_KEYS:
        return df, df.limit(0)
    num_blocks = min(max(batch_count // _KEYS_PER_BLOCK, _MIN_BLOCKS), _MAX_BLOCKS)
    key_hash = "xxhash64({})".format(", ".join(f"`{name}`" for name in on))
    block_index = f"pmod(xxhash64({key_hash}), {num_blocks})"
    masks = {
        f"_word{n}": f"(1L << int(({key_hash} >>> {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    # Equal values of different types hash differently.
    cast_keys = batch.select(
        [F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    bloom = F.broadcast(
        cast_keys.coalesce(_FILTER_TASKS)
        .groupBy(F.expr(block_index).alias("_block"))
        .agg(*[F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()])
    )
    conditions = [
        f"{block_index} = _block",
        *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
    ]
    might_contain = F.expr(" AND ".join(conditions))
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def sparse_lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or anti ``lookup_join`` on materialized tables, shuffling only candidate rows."""
    if fits_broadcast(table):
        return lookup_join(df, table, on, how)
    candidates, unmatched = split_by_candidate_keys(df, table, on)
    return union_by_name([lookup_join(candidates, table, on, how), unmatched])


def find_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of a distinct, materialized ``batch`` whose ``key`` is not in a far larger table."""
    existing_keys = semi_join_batch(existing.select(*key), batch, key, exact=False)
    if fits_broadcast(batch):
        return batch.join(F.broadcast(existing_keys), list(key), "left_anti")
    return sparse_lookup_join(batch, materialize(existing_keys), key, "left_anti")


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: Sequence[str], day: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the version of its member that was effective on ``day``.

    ``versions`` has one row per member (``on``) and ``valid_from``. A version is effective until
    the next starts; the first has no lower bound and the last no upper bound, so every dated row
    of a known member matches exactly one. The version's other columns are added to the row.

    A plain range join compares a row with every version of its member, which is too expensive for
    a best seller that changes daily. Members with a long history are therefore also joined on a
    short date bucket; the other members, usually nearly all, need no row replication.
    """
    valid_from = F.col("valid_from")
    long_histories = (
        versions.groupBy(*on)
        .agg(
            F.count("*").alias("_n"),
            F.min(valid_from).alias("_first"),
            F.max(valid_from).alias("_last"),
        )
        .filter(F.col("_n") > _PERIOD_DAYS)
    )
    if not fits_broadcast(versions):
        # Materialize to get its actual size: it can usually be broadcast, which avoids a shuffle.
        long_histories = materialize(long_histories)
    clamped_day = F.greatest("_first", F.least("_last", day))
    probes = lookup_join(df, long_histories, on, "left").withColumn(
        "_period", _period(clamped_day)
    )

    member_window = Window.partitionBy(*on)
    ordered_window = member_window.orderBy(valid_from)
    intervals = versions.withColumns(
        {
            "_n": F.count("*").over(member_window),
            "_from": F.when(F.row_number().over(ordered_window) > 1, valid_from),
            "_until": F.date_sub(F.lead(valid_from).over(ordered_window), 1),
        }
    )
    periods = F.sequence(_period(valid_from), _period(F.coalesce("_until", valid_from)))
    intervals = intervals.withColumn("_period", F.explode(periods)).drop(
        "valid_from", "_n"
    )

    is_effective = (
        f"`{day}` >= coalesce(_from, `{day}`) AND `{day}` <= coalesce(_until, `{day}`)"
    )
    joined = lookup_join(probes, intervals, [*on, "_period"], how, where=is_effective)
    return joined.drop("_n", "_first", "_last", "_period", "_from", "_until")


class InlineAsOfLookup:
    """A ``lookup_as_of`` that reuses an existing join to the members to avoid another shuffle.

    ``attach`` adds each member's history, if short, as an array column to carry through that join.
    ``resolve`` selects the version once the rows have a date, and joins only the few long histories.
    """

    def __init__(self, versions: DataFrame, on: Sequence[str], how: str = "inner"):
        self.on = on
        self.how = how
        self._values = [
            name for name in versions.columns if name not in (*on, "valid_from")
        ]
        self._history = f"_history_of_{on[0]}"
        self._carried, self._joined = None, versions
        if not fits_broadcast(versions):
            history = F.sort_array(
                F.collect_list(F.struct("valid_from", *self._values))
            )
            histories = materialize(
                versions.groupBy(*on).agg(history.alias(self._history))
            )
            is_short = F.size(self._history) <= _PERIOD_DAYS
            short_history = F.when(is_short, F.col(self._history))
            self._carried = histories.withColumn(self._history, short_history)
            long_histories = histories.filter(~is_short).select(
                *on, F.inline(self._history)
            )
            self._joined = (
                None
                if long_histories.isEmpty()
                else materialize(long_histories.hint("rebalance"))
            )

    def attach(self, members: DataFrame) -> DataFrame:
        """Add the inline history column to ``members``, if ``resolve`` needs it."""
        if self._carried is None:
            return members
        return lookup_join(members, self._carried, self.on, self.how)

    def resolve(self, df: DataFrame, day: str) -> DataFrame:
        """Add the columns of the version effective on ``day`` to rows derived from ``attach``."""
        if self._carried is None:
            return lookup_as_of(df, self._joined, self.on, day, self.how)
        next_day = f"date_add(`{day}`, 1)"
        dates = f"sort_array(concat({self._history}.valid_from, array({next_day})))"
        num_started = F.expr(f"int(array_position({dates}, {next_day})) - 1")
        version = F.when(
            F.isnotnull(day),
            F.get(self._history, F.greatest(num_started - 1, F.lit(0))),
        )
        values = {name: version[name] for name in self._values}
        if self._joined is not None:
            df = lookup_as_of(df, self._joined, self.on, day, "left")
            values = {name: F.coalesce(name, value) for name, value in values.items()}
        df = df.withColumns(values).drop(self._history)
        return df.filter(F.isnotnull(day)) if self.how == "inner" else df


def _period(day: Column) -> Column:
    """Return the date bucket of ``day`` if the version count ``_n`` marks a long history, else 0."""
    return F.when(
        F.col("_n") > _PERIOD_DAYS, F.floor(F.unix_date(day) / _PERIOD_DAYS)
    ).otherwise(0)
