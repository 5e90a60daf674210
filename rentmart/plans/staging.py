"""Staging step of a CSV load: validate the folder, then parse each file exactly once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, FieldType, SourceTable
from rentmart.functions.cells import parse_with_rejects, get_value_columns
from rentmart.functions.identifiers import hash_row
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.operators.joins import semi_join
from rentmart.plans.controls import REJECTS_TABLE, rejects_of
from rentmart.plans.star import TargetTable
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import materialize
from rentmart.sources.csv_extracts import (
    RECORD_ERRORS,
    SOURCE_FILE,
    find_extracts,
    validate_records,
    read_layouts,
    refusing_broken_records,
)
from rentmart.sources.headers import ExtractError

QUARANTINE = "quarantine"
RECORD_COUNTS = "record_counts"


class StagedExtracts:
    """One folder of CSV extracts, typed, deduplicated and staged as Parquet in scratch space.

    Parsing text is the most expensive part of a load, and a source can feed several targets and the
    rejects table. Staging also detects missing files, invalid headers and malformed records before
    any warehouse write. Text columns that none of the ``targets`` use are shuffled only as a hash.

    Records *conflict* if they share a key but differ in any value. Conflicting and malformed
    records raise ``ExtractError``; with ``quarantine``, they are quarantined and the rest accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Iterable[SourceTable],
        targets: Sequence[TargetTable],
        quarantine: bool = False,
    ) -> None:
        layouts = find_extracts(spark, folder, tables)
        self._spark = spark
        self._records: dict[str, DataFrame] = {}

        def read_valid_records(name: str) -> DataFrame:
            if not quarantine:
                return read_layouts(spark, layouts[name])
            self._records[name] = materialize(
                validate_records(spark, layouts[name]), "records"
            )
            return self._records[name].filter("fault IS NULL")

        def stage_source(name: str) -> DataFrame:
            downstream_targets = [target for target in targets if target.source == name]
            with refusing_broken_records(SOURCES[name]):
                return materialize(
                    _deduplicate(
                        read_valid_records(name), SOURCES[name], downstream_targets
                    ),
                    name,
                )

        self._checked = dict(zip(layouts, parallel_map(spark, stage_source, layouts)))
        self._conflicts = (
            self._keys().groupBy("source_table", "row_key").count().filter("count > 1")
        )
        if quarantine:
            self._conflicts = materialize(self._conflicts, "conflicts")
            for name, df in self._checked.items():
                key = SOURCES[name].key.name
                self._checked[name] = df.join(
                    self._conflicting_keys(name, key), key, "left_anti"
                )
        elif (
            sample_conflicts := self._conflicts.groupBy("source_table")
            .agg(F.min("row_key"))
            .collect()
        ):
            errors = (
                f"{name}: different records have the key {key}"
                for name, key in sample_conflicts
            )
            raise ExtractError("; ".join(sorted(errors)))

    def typed(self, name: str) -> DataFrame:
        """Return the typed, accepted rows of a source."""
        df = self._checked[name]
        return df.selectExpr(*get_value_columns(df))

    def side_tables(self) -> dict[str, DataFrame]:
        """Return the rejects table and, with quarantine, the quarantine and record count tables."""
        tables = {REJECTS_TABLE: rejects_of(self._checked)}
        if self._records:
            quarantined_df = materialize(
                union_by_name(map(self._set_aside, self._records)), QUARANTINE
            )
            tables |= {
                QUARANTINE: quarantined_df,
                RECORD_COUNTS: self._counts(quarantined_df),
            }
        return tables

    def _keys(self) -> DataFrame:
        return union_by_name(
            df.selectExpr(
                f"'{name}' AS source_table",
                f"CAST({SOURCES[name].key.name} AS string) AS row_key",
            )
            for name, df in self._checked.items()
        )

    def _conflicting_keys(self, name: str, key_alias: str) -> DataFrame:
        source_conflicts = self._conflicts.filter(F.col("source_table") == name)
        return source_conflicts.select(
            F.col("row_key").try_cast(SOURCES[name].key.raw_type).alias(key_alias)
        )

    def _set_aside(self, name: str) -> DataFrame:
        records = self._records[name]
        key = SOURCES[name].key.raw_name
        conflicting_df = semi_join(
            records.filter("fault IS NULL"), self._conflicting_keys(name, key)
        )
        return (
            records.filter("fault IS NOT NULL")
            .unionByName(conflicting_df)
            .selectExpr(
                f"'{name}' AS source_table",
                SOURCE_FILE,
                "record",
                "coalesce(fault, 'conflicting') AS reason",
            )
        )

    def _counts(self, quarantined_df: DataFrame) -> DataFrame:
        reasons = (*RECORD_ERRORS, "conflicting")
        tagged_dfs = [
            create_literal_df(
                self._spark, [(name,) for name in self._records], "source_table string"
            ),
            quarantined_df.selectExpr("source_table", "reason AS kind"),
            self._keys().selectExpr("source_table", "'accepted' AS kind"),
            *(
                df.selectExpr(f"'{name}' AS source_table", "'records' AS kind")
                for name, df in self._records.items()
            ),
        ]
        kinds = ("records", *reasons, "accepted")
        return (
            union_by_name(tagged_dfs)
            .groupBy("source_table")
            .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
            .selectExpr(
                "source_table",
                *kinds[:-1],
                f"{' - '.join(kinds)} AS repeated",
                "accepted",
            )
        )


def _deduplicate(
    df: DataFrame, table: SourceTable, downstream_targets: Sequence[TargetTable]
) -> DataFrame:
    required_cols = [
        column.raw_name
        for column in table.fields
        if column is table.key
        or column.kind is not FieldType.TEXT
        or any(target.keeps(column.name) for target in downstream_targets)
    ]
    unused_cols = [name for name in table.raw_names if name not in required_cols]
    projected_df = df.select(
        *required_cols, *([hash_row(unused_cols)] if unused_cols else [])
    )
    return parse_with_rejects(projected_df.distinct().select(*required_cols), table)
