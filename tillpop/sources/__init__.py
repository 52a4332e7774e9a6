"""Readers for till logs and sales tables, and writers of output folders."""

from tillpop.sources.logs import (
    delivery_files_frame,
    load_partitioned,
    read_log_folder,
    read_shop_log,
    scan_lines,
    select_paths,
    shop_log_lines,
)
from tillpop.sources.invoices import read_invoice_lines
from tillpop.sources.outputs import (
    committed_versions,
    latest_version,
    new_version_path,
    write_parquet_version,
    write_text_version,
)

__all__ = [
    "delivery_files_frame", "load_partitioned", "read_log_folder", "read_shop_log",
    "scan_lines", "select_paths", "shop_log_lines", "read_invoice_lines",
    "committed_versions", "latest_version", "new_version_path",
    "write_parquet_version", "write_text_version",
]
