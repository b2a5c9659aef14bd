"""Upsert and merge operations that apply a batch to a stored table.

Every operation stages its batch first, so that the batch is computed once and cannot change mid-operation. It
then finds the partitions that contain the batch's keys, reading only the key columns, and rewrites just those.
Rows for other partitions are appended. Applying a batch is idempotent, except for rows that cannot match
themselves, such as those with a null key.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.operators.bounds import get_column_bounds
from spanledger.operators.joins import join_lookup, filter_by_keys
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import is_broadcastable, materialize_if_large
from spanledger.sources.layout import Partitioning
from spanledger.sources.table import Progress, Table
from spanledger.sources.workspace import stage, staged


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for the same key, making the merge ambiguous."""


def replace_groups(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    groups: DataFrame | None = None,
    locate: Callable[[DataFrame], Iterable[object]] | None = None,
    progress: Progress = None,
) -> None:
    """Delete every stored row whose ``keys`` occur in the batch, and insert the batch.

    Args:
        groups: The distinct keys to delete. Needed if some of them have no rows left in the batch.
        locate: Returns the partitions that may contain those keys, for partition pruning.
        progress: Committed as the table's ``progress`` together with the update.
    """
    if not table.exists:
        table.overwrite(batch, progress)
        return
    with staged(batch) as staged_batch:
        groups = staged_batch.select(*keys).distinct() if groups is None else groups
        existing_keys, affected_partitions = _find_existing_keys(
            table,
            groups,
            _read_candidate_partitions(table, groups, locate and locate(groups)),
        )
        unchanged_rows = join_lookup(
            table.read(affected_partitions), existing_keys, keys, "left_anti"
        )
        table.replace(
            affected_partitions,
            unchanged_rows.unionByName(
                table.aligned(staged_batch), allowMissingColumns=True
            ),
            progress,
        )


def upsert_with_reducer(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    *,
    within: Iterable[object] | None = None,
    progress: Progress = None,
) -> None:
    """Upsert the batch, using ``reducer`` to collapse the stored row and batch rows into one row per key.

    If ``reducer`` is insensitive to order and duplicates (e.g. a maximum), the upsert is order-independent and
    idempotent. Pass the partitions that may contain the batch's keys as ``within`` to avoid scanning the rest.
    """
    if not table.exists:
        table.overwrite(reducer(batch), progress)
        return
    with staged(batch) as staged_batch:
        batch_keys = staged_batch.select(*keys).distinct()
        existing_keys, affected_partitions = _find_existing_keys(
            table, batch_keys, _read_candidate_partitions(table, batch_keys, within)
        )
        stored = table.read(affected_partitions)
        rows_to_reduce, unchanged_rows = stored, stored.limit(0)
        if is_broadcastable(existing_keys) and not is_broadcastable(stored):
            # A broadcast join cheaply splits off the unaffected rows, so ``reducer`` need not shuffle them.
            rows_to_reduce, unchanged_rows = (
                join_lookup(stored, existing_keys, keys, how)
                for how in ("left_semi", "left_anti")
            )
        reduced = reducer(
            rows_to_reduce.unionByName(
                table.aligned(staged_batch), allowMissingColumns=True
            )
        )
        table.replace(
            affected_partitions,
            unchanged_rows.unionByName(reduced, allowMissingColumns=True),
            progress,
        )


def upsert_top_ranked(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    **options: object,
) -> None:
    """Upsert the batch, keeping each key's first stored or batch row by ``order_by``. See ``upsert_with_reducer``."""
    upsert_with_reducer(
        table, batch, keys, lambda df: first_per_key(df, keys, order_by), **options
    )


def insert_if_absent(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Insert one row for each key not yet in the table. Rows with equal keys must be exact duplicates.

    Deduplicates against the table itself, so no separate state is needed. If the table is partitioned by one of
    the keys, only the batch's partitions are read.
    """
    if not table.exists:
        table.overwrite(batch.distinct())
        return
    with staged(batch.distinct()) as staged_batch:
        existing_keys = _read_candidate_partitions(
            table, staged_batch.select(*keys)
        ).select(*keys)
        table.append(join_lookup(staged_batch, existing_keys, keys, "left_anti"))


def merge(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    conditions: Sequence[Column] = (),
    range_column: str | None = None,
    action_column: str | None = None,
) -> None:
    """Update every stored row that matches a batch row, and insert the unmatched batch rows.

    Args:
        keys: Columns that must be equal for a match. Null keys never match.
        conditions: Additional match conditions over ``target.<column>`` and ``batch.<column>``.
        range_column: Match only stored rows whose value in this column is within the batch's range. The rest of
            the table is not read, so a stored row outside the range is kept alongside the new row for its key.
        action_column: A column in which to record "updated" or "inserted" on the rows that are written.

    Raises:
        DuplicateKeyError: The batch has multiple rows for the same key. The table is left unchanged.
    """
    with staged(batch) as staged_batch:
        _require_unique_keys(staged_batch, keys)
        updates, inserts = (
            _with_action(staged_batch, action_column, action)
            for action in ("updated", "inserted")
        )
        if not table.exists:
            table.overwrite(inserts)
            return
        is_match = F.col("batch").isNotNull()
        for condition in conditions:
            is_match &= condition
        if range_column:
            low, high = get_column_bounds(staged_batch, range_column)
            candidates = table.between(range_column, low, high)
            is_match &= F.col("target")[range_column].between(low, high)
        else:
            candidates = _read_candidate_partitions(table, staged_batch.select(*keys))
        existing_keys, affected_partitions = _find_existing_keys(
            table, staged_batch.select(*keys), candidates
        )

        updates, inserts = materialize_if_large(
            join_lookup(updates, existing_keys, keys, "left_semi")
        ), table.aligned(inserts)
        stored = table.read(affected_partitions).unionByName(
            inserts.limit(0), allowMissingColumns=True
        )
        joined = join_lookup(
            _pack_as_struct(stored, keys, "target"),
            _pack_as_struct(updates, keys, "batch"),
            keys,
        )
        matched_keys = (
            joined.filter(is_match).select(*keys).distinct()
            if conditions
            else existing_keys
        )
        table.replace(
            affected_partitions,
            _update_matched_rows(joined, is_match).unionByName(
                join_lookup(inserts, matched_keys, keys, "left_anti")
            ),
        )


def compact(table: Table, max_folders: int = 1) -> None:
    """Rewrite the partitions that repeated appends have fragmented across more than ``max_folders`` folders."""
    if fragmented_partitions := [
        name for name, folders in table.folders.items() if len(folders) > max_folders
    ]:
        table.replace(fragmented_partitions, table.read(fragmented_partitions))


def _read_candidate_partitions(
    table: Table, lookup_keys: DataFrame, within: Iterable[object] | None = None
) -> DataFrame:
    """Read the ``within`` partitions if given, else those derived from ``lookup_keys``, else the whole table."""
    if within is None and table.is_partitioned_by(*lookup_keys.columns):
        within = table.partitions_of(lookup_keys)
    return table.read(within)


def _find_existing_keys(
    table: Table, lookup_keys: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, list[str | None]]:
    """Return the subset of the distinct ``lookup_keys`` found in ``candidates``, and their partitions.

    Most keys in a batch are new, so the existing ones are often few enough to broadcast even if the batch is not.
    """
    partitioning = table.layout.partitioning
    partition = partitioning.value() if partitioning else F.lit(None).cast("string")
    key_partitions = candidates.select(
        *lookup_keys.columns, partition.alias("_partition")
    )
    matches = stage(filter_by_keys(key_partitions, lookup_keys).distinct())
    return matches.drop("_partition"), Partitioning("partition", "_partition").of(
        matches
    )


def _require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    counts = (
        batch.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    if duplicate_key := counts.filter(F.col("_rows") > 1).select(*keys).first():
        raise DuplicateKeyError(
            f"the batch has more than one row for {duplicate_key.asDict()}"
        )


def _pack_as_struct(df: DataFrame, keys: Sequence[str], struct_name: str) -> DataFrame:
    return df.select(*keys, F.struct("*").alias(struct_name))


def _update_matched_rows(joined: DataFrame, is_match: Column) -> DataFrame:
    """Return the ``target`` rows, updated with their ``batch`` values where ``is_match`` is true."""
    target_columns, batch_columns = (
        joined.schema[side].dataType.names for side in ("target", "batch")
    )
    updated_row = F.struct(
        *(
            f"batch.{name}" if name in batch_columns else f"target.{name}"
            for name in target_columns
        )
    )
    return joined.select(
        F.when(is_match, updated_row).otherwise(F.col("target")).alias("row")
    ).select("row.*")


def _with_action(df: DataFrame, action_column: str | None, action: str) -> DataFrame:
    return df.withColumn(action_column, F.lit(action)) if action_column else df
