"""Reading the raw inputs with declared schemas and writing job outputs."""

from panelcast.sources.schemas import INPUT_SCHEMAS
from panelcast.sources.tables import (
    read_input, read_inputs, read_table, write_table, MonthlySnapshots, SnapshotTable,
)

__all__ = ["INPUT_SCHEMAS", "read_input", "read_inputs", "read_table", "write_table", "MonthlySnapshots",
           "SnapshotTable"]
