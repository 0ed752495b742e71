"""Sources and sinks: workspace tables, literal paths, external tables and catalogs."""

from tablewright.sources.tables import (
    WORKSPACE_TABLES,
    load,
    new_run_dir,
    register_views,
    shared_dir,
    table_path,
)

__all__ = ["WORKSPACE_TABLES", "load", "new_run_dir", "register_views", "shared_dir", "table_path"]
