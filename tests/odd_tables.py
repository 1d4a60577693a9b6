"""Helpers that generate synthetic edge-case variants of the input tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Non-nullable columns per table. The first is the key: rows that share it are duplicates.
NON_NULLABLE_COLUMNS = {
    "applications": ["application_id"],
    "application_feed": ["message_id", "application_id", "received_at"],
    "passengers": ["passenger_id"],
    "gems": ["gem_id"],
    "course_reviews": ["review_id"],
    "events": ["event_id"],
    "documents": ["doc_id"],
    "csv_lines": ["file_id", "line_no", "dataset", "line_text"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write a copy of each table with skewed values, extra nulls and NaNs, and very large IDs.

    About a third of the rows share the same values in all nullable columns. Rows are shuffled
    and split across three files.
    """
    rng = np.random.default_rng(0)
    for name, required_columns in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        _, key_indices = np.unique(
            table[required_columns[0]].to_numpy(), return_inverse=True
        )
        skew_mask = rng.random(len(table))[key_indices] < 1 / 3
        columns = {}
        for column, values in zip(table.column_names, table.columns):
            if column in required_columns:
                columns[column] = (
                    pc.add(values, 2**40) if column.endswith("_id") else values
                )
                continue
            random_draws = rng.random(len(table))[key_indices]
            corrupted = pc.if_else(random_draws < 0.03, None, values)
            if pa.types.is_floating(values.type):
                corrupted = pc.if_else(random_draws > 0.98, np.nan, corrupted)
            columns[column] = pc.if_else(skew_mask, values[0], corrupted)
        shuffled = pa.table(columns).take(rng.permutation(len(table)))
        for part_index in range(3):
            write_part(shuffled, target_dir / f"{name}.parquet", part_index, 3)
    return str(target_dir)


def write_minimal_tables(
    source_dir: str, target_dir: Path, rows: int, blank: bool
) -> str:
    """Write the first ``rows`` rows of each table, setting nullable columns to null if ``blank``."""
    for name, required_columns in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet").slice(0, rows)
        for i, field in enumerate(table.schema):
            if blank and field.name not in required_columns:
                table = table.set_column(i, field, pa.nulls(rows, field.type))
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_part(
    table: pa.Table, output_dir: Path, part_index: int, n_parts: int
) -> None:
    """Write one of ``n_parts`` contiguous slices of the table as a Parquet part file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    rows = np.array_split(np.arange(len(table)), n_parts)[part_index]
    pq.write_table(table.take(rows), output_dir / f"part-{part_index}.parquet")
