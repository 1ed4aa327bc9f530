"""Table schemas, readers, writers and the shared work folder."""

from cashcast.sources.tables import (
    HOLIDAY_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    PAYMENT_FORECAST_SCHEMA,
    QUANTILE_FORECAST_SCHEMA,
    read_holidays,
    read_ledger,
    read_payment_forecasts,
    read_quantile_forecasts,
    read_table,
    run_dir,
    table_path,
    work_dir,
    write_table,
)

__all__ = [
    "HOLIDAY_SCHEMA", "LEDGER_COLUMNS", "LEDGER_SCHEMA", "PAYMENT_FORECAST_SCHEMA",
    "QUANTILE_FORECAST_SCHEMA", "read_holidays", "read_ledger", "read_payment_forecasts",
    "read_quantile_forecasts", "read_table", "run_dir", "table_path", "work_dir", "write_table",
]
