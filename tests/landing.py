"""Split a landed table into several files by month of a time column, in time order."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_by_month(src: str, dest: str, column: str) -> list[str]:
    table = pq.read_table(src)
    months = pc.strftime(table[column], format="%Y-%m")
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i, m in enumerate(sorted(set(months.to_pylist()))):
        part = table.filter(pc.equal(months, m))
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(path)
    return paths
