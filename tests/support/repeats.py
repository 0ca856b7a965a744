"""Synthetic staging tables with mostly unique IDs and a few duplicated or corrected rows."""

from pathlib import Path

from tests.support.tables import assignment, customer, invoice, record, write_inputs

LATER_LOAD = "2025-03-01 02:00"


def write_tables_with_duplicates(data_dir: Path) -> str:
    """Write inputs with CDRs 1-50: 1 is duplicated, 2 moves to the next day, 3 has no service."""
    records = [record(cdr_id, 1, "2025-02-01") for cdr_id in (1, 1, 2, *range(4, 51))]
    records.append(record(2, 1, "2025-02-02", charge="7", load_date=LATER_LOAD))
    records.append(record(3, 1, "2025-02-01", service_id=None))
    invoices = [invoice(billing_id, 1, "2025-01-01") for billing_id in (1, 2)]
    return write_inputs(
        data_dir,
        stg_customer=[customer(1)],
        stg_customer_product=[assignment(1, 1, "2024-01-01")],
        stg_billing=[*invoices, invoice(2, 1, "2025-01-01", load_date=LATER_LOAD)],
        stg_cdr=records,
    )
