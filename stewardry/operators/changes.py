"""Change data capture (CDC): apply changes to a table and diff two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stewardry.functions.text import concat_true_names
from stewardry.operators.joins import is_broadcastable, materialize_for_join
from stewardry.operators.sieves import Sieve


def classify_changes(
    target_keys_df: DataFrame, changes_df: DataFrame, key: str, delete_flag_col: str
) -> DataFrame:
    """Label each change with an ``action`` of 'insert', 'update' or 'delete', dropping deletes of missing keys.

    Both inputs must be unique on ``key``. Other columns of ``target_keys_df`` pass through and are null for inserts.
    """
    is_delete = col(delete_flag_col)
    in_target = col("_present")
    action = (
        when(in_target & is_delete, "delete")
        .when(in_target, "update")
        .when(~is_delete, "insert")
    )
    classified = changes_df.join(
        target_keys_df.withColumn("_present", lit(True)), key, "left"
    ).withColumn("action", action)
    return classified.dropna(subset="action").drop("_present", delete_flag_col)


def split_affected_rows(
    target: DataFrame, classified: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the target, without shuffling it, into rows that an update or delete may affect and all other rows."""
    keys_df = classified.filter("action != 'insert'").select(
        col(key).cast(target.schema[key].dataType)
    )
    return Sieve.of(keys_df, [key]).split(target)


def apply_changes(
    target: DataFrame, classified: DataFrame, key: str, all_concerned: bool = False
) -> DataFrame:
    """Merge the classified changes into the target and return the result.

    Updates overwrite the columns present in the changes, even with nulls, and preserve the others. Inserts leave the
    other columns null. Columns present only in the changes are added, and are null in unchanged rows.

    If the changes are too large to broadcast, only the potentially affected target rows are shuffled for the join.
    Set ``all_concerned`` if the target already contains only those rows.
    """
    action = col("action")
    change_cols = [name for name in classified.columns if name not in (key, "action")]
    edits_df = classified.filter(action != "insert").select(
        key, "action", struct(*change_cols).alias("_new")
    )
    old_values = {name: col(name) for name in target.columns}
    new_values = {
        name: when(action == "update", col("_new")[name]).otherwise(
            old_values.get(name)
        )
        for name in change_cols
    }
    if (
        all_concerned
        or is_broadcastable(edits_df)
        or target.schema[key].dataType != edits_df.schema[key].dataType
    ):
        joined_df = target.join(edits_df, key, "left")
    else:
        affected_df, unaffected_df = split_affected_rows(target, classified, key)
        joined_df = affected_df.join(edits_df, key, "left").unionByName(
            unaffected_df, allowMissingColumns=True
        )
    retained_df = joined_df.filter(~action.eqNullSafe("delete")).withColumns(new_values)
    inserts_df = classified.filter(action == "insert").drop("action")
    return retained_df.select(
        *dict.fromkeys([*target.columns, *change_cols])
    ).unionByName(inserts_df, allowMissingColumns=True)


def difference(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning change_type, changed_columns and the before and after rows for each changed key.

    ``change_type`` is 'insert', 'delete' or 'update'. For updates, ``changed_columns`` is a comma-separated list of the
    columns that differ. Columns present in both snapshots are compared with null-safe equality. The keys must be unique
    and non-null in both snapshots.
    """
    compare_cols = [
        name
        for name in before_df.columns
        if name in after_df.columns and name not in keys
    ]
    old, new = col("before"), col("after")
    joined_df = before_df.select(*keys, struct(*compare_cols).alias("before")).join(
        after_df.select(*keys, struct(*compare_cols).alias("after")), list(keys), "full"
    )
    changed_cols = concat_true_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in compare_cols}
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *keys,
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        when(old.isNotNull() & new.isNotNull(), changed_cols).alias("changed_columns"),
        old,
        new,
    )


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique ``key`` is not in ``existing_df``. If there are few, only the keys are shuffled."""
    new_keys_df = df.select(key).join(existing_df.select(key), key, "left_anti")
    return df.join(materialize_for_join(new_keys_df), key, "left_semi").select(
        *df.columns
    )


def get_latest_changes(
    changes_df: DataFrame, existing_df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key by ``order_cols``, unless an existing row for that key is at least as recent.

    The key's latest existing row is included as the ``replaced`` struct. A single aggregation handles both inputs.
    """

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            key,
            struct(struct(*order_cols).alias("_rank"), *df.drop(key).columns).alias(
                name
            ),
        )

    combined_df = pack_rows(changes_df, "_change").unionByName(
        pack_rows(existing_df, "replaced"), allowMissingColumns=True
    )
    latest_df = combined_df.groupBy(key).agg(
        F.max("_change").alias("_change"), F.max("replaced").alias("replaced")
    )
    newer_df = latest_df.filter(
        col("replaced").isNull() | (col("_change._rank") > col("replaced._rank"))
    )
    return newer_df.select(key, "_change.*", "replaced").select(
        *changes_df.columns, "replaced"
    )
