"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climetrics.session import checkpoint_root, work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    The folder is shared by all executors, so a lost executor loses no rows,
    and later steps start from the stored rows instead of the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once as a Parquet table in the checkpoint folder, which takes less room for many short rows."""
    path = work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
