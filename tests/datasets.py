"""Helpers for reading and creating Parquet test datasets."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from civicspark import schemas

# Tables to inject nulls into, each mapped to the columns that its source always populates.
NON_NULL_COLUMNS = {
    "raw_requests": (),
    "raw_incidents": ("source_dataset",),
    "raw_alerts": ("snapshot_ts", "mode", "informed_entity_count"),
    "raw_census": (
        "acs_year",
        "state_fips",
        "county_fips",
        "county_name",
        "tract",
        "geoid",
    ),
    "raw_crosswalk": (),
    "risk_scenarios": ("scenario_id",),
}
NON_UNIQUE_KEYS = {
    "raw_requests": "unique_key",
    "raw_incidents": "cmplnt_num",
    "raw_alerts": "alert_id",
    "raw_census": "geoid",
    "raw_crosswalk": "geoid",
}


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file using an input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(schemas.INPUTS[table_name], timestamp_utc=False)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def create_dataset(data_dir, **tables):
    """Write a dataset with the given rows and return its path. Omitted tables are empty."""
    for table_name in schemas.INPUTS:
        write_rows(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def create_dirty_dataset(source_dir, target_dir):
    """Copy a dataset, deterministically injecting duplicate rows, key conflicts and nulls."""
    rng = random.Random(7)
    tables = {
        table_name: read_rows(source_dir, table_name) for table_name in schemas.INPUTS
    }
    for table_name, key in NON_UNIQUE_KEYS.items():
        rows = tables[table_name]
        duplicate_rows = [dict(row) for row in rng.sample(rows, len(rows) // 8)]
        duplicate_keys = [row[key] for row in rng.sample(rows, 20)]
        conflicts = [
            row | {key: rng.choice(duplicate_keys)} for row in rng.sample(rows, 100)
        ]
        rows += duplicate_rows + conflicts
        rng.shuffle(rows)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        for row in tables[table_name]:
            row.update(
                {
                    c: None
                    for c in row
                    if c not in non_null_columns and rng.random() < 0.03
                }
            )
    return create_dataset(target_dir, **tables)
