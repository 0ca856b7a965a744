"""Small synthetic input tables that exercise edge cases.

Values are sampled from short lists of boundary cases, so ties, overlaps and nulls are common. The
data is skewed: one customer accounts for a third of the assignments, invoices and CDRs, and many
customers share one phone number.
"""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from tests.support import tables
from tests.support.tables import day, parse_timestamp

SKEWED_CUSTOMER_ID = 7
CUSTOMER_IDS = range(-2, 38)
INACTIVE_CUSTOMER_IDS = range(50, 65)

DAYS = (
    "2016-03-31 2019-12-31 2020-01-01 2020-01-31 2020-02-29 2024-03-31 2024-04-01 2024-07-01 "
    "2025-02-28 2025-03-01 2025-03-09 2025-03-31 2025-04-01 2025-06-12 2025-07-01 2025-07-12 "
    "2025-08-01 2025-08-10 2025-08-11 2025-08-31 2025-09-01 2025-09-09 2025-09-10 2025-09-11 "
    "2025-09-30 2026-12-31 2027-01-01"
).split()
LOAD_TIMESTAMPS = (
    "2024-04-01 02:00",
    "2025-03-09 02:00",
    "2025-03-09 14:00",
    "2025-07-01 02:00",
    "2025-08-11 14:00",
    "2025-09-01 00:00",
    "2025-09-01 14:00",
    "2025-09-09 00:00",
    "2025-09-09 02:00",
    "2025-09-10 02:00",
)
# 02:30 on 2025-03-09 falls in the DST gap in New York, the test session's time zone.
TIMES_OF_DAY = (
    "00:00",
    "02:00",
    "02:30",
    "03:00:00.000001",
    "14:59:59.999999",
    "23:30",
    "23:59:59",
)
REGIONS = (
    "North",
    "North",
    " North ",
    "north",
    "North\t",
    "Süd",
    "Süd",
    "",
    None,
    "R" * 51,
)
TYPES = (
    "Prepaid",
    "Prepaid",
    "Prepaid ",
    "Postpaid",
    "Postpaid",
    "postpaid",
    "Hybrid",
    "",
    None,
)
AMOUNTS = ("0", "0.01", "-20", "49.99", "50", "100", "9999999999.99")
CHARGES = (
    None,
    "0",
    "0.0050",
    "-0.0050",
    "0.8",
    "1",
    "1",
    "1.2",
    "25",
    "-25",
    "999999.9999",
)
QUANTITIES = (None, "0", "0.001", "2", "2", "2", "-2", "1666666.666", "999999999.999")
CDR_FIELD_VALUES = (
    (
        "1",
        "007",
        " 12 ",
        "9" * 18,
        "9" * 19,
        "-1",
        "1.0",
        "١٢",
        "1\n",
        "cdr_id",
        " cdr_id",
        "",
    ),
    (
        "2025-02-29 00:00:00",
        "2025-03-09 24:00:00",
        "2025-3-9 01:00:00",
        "0000-01-01 00:00:00",
    ),
    (
        "2025-03-09T01:00:00",
        "2025-03-09",
        "2024-02-29 23:59:59",
        "2025-03-09 01:00:60",
        "a|b",
    ),
    (
        "-0.00005",
        "1e3",
        "1,5",
        ".5",
        "5.",
        "NaN",
        "999999.99995",
        "999999999.9995",
        "1" * 45,
    ),
)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``data_dir``."""
    generator = _RandomRowGenerator(seed)
    # These customers have a product and a placeholder MSISDN, but no invoices or usage.
    inactive_customers = [
        tables.customer(customer_id, msisdn="0")
        for customer_id in INACTIVE_CUSTOMER_IDS
    ]
    inactive_assignments = [
        tables.assignment(1000 + customer_id, customer_id, "2025-01-01")
        for customer_id in INACTIVE_CUSTOMER_IDS
    ]
    return tables.write_inputs(
        data_dir,
        stg_customer=generator.staged(CUSTOMER_IDS, generator.customer, loads=5)
        + inactive_customers,
        stg_product=generator.staged(range(1, 7), generator.product, loads=3),
        stg_customer_product=generator.staged(range(150), generator.assignment, loads=2)
        + inactive_assignments,
        stg_billing=generator.staged(range(400), generator.invoice, loads=3),
        stg_cdr=generator.staged(range(1500), generator.record, loads=2),
        src_customer=[
            generator.source_customer(customer_id) for customer_id in range(3, 45)
        ]
        + inactive_customers,
        cdr_export=[generator.line(line_id) for line_id in range(300)],
    )


class _RandomRowGenerator(random.Random):
    def staged(
        self, ids: range, make_row: Callable[[int], dict], loads: int
    ) -> list[dict]:
        rows = []
        for row_id in ids:
            for load_date in self.sample(LOAD_TIMESTAMPS, self.randint(1, loads)):
                rows += [make_row(row_id) | {"load_date": load_date}] * self.choice(
                    (1, 1, 1, 2)
                )
        self.shuffle(rows)
        return rows

    def customer_id(self) -> int:
        return self.choice(
            (SKEWED_CUSTOMER_ID, self.randint(-2, 42), self.randint(-2, 42))
        )

    def customer(self, customer_id: int) -> dict:
        msisdn = self.choice(
            (None, "", "0", " 0", "5" * 16, *[str(self.randint(1, 150))] * 15)
        )
        base_row = tables.customer(
            customer_id,
            customer_type=TYPES[customer_id % 5],
            activation_date=min(self.choices(DAYS, k=2)),
            deactivation_date=self.choice((None, None, self.choice(DAYS))),
            last_updated=self.choice((None, *LOAD_TIMESTAMPS[:6])),
        )
        overrides = (
            {},
            {"msisdn": msisdn},
            {"region": self.choice(REGIONS), "customer_type": self.choice(TYPES)},
            {"customer_name": self.choice((None, " Padded ", "名" * 101))},
        )
        return base_row | self.choice(overrides)

    def source_customer(self, customer_id: int) -> dict:
        non_empty_fields = {
            name: value for name, value in self.customer(customer_id).items() if value
        }
        last_updated = self.choice(
            (None, *LOAD_TIMESTAMPS, "2025-09-11 02:00", "2025-09-11 02:00:00.000001")
        )
        return (
            tables.customer(customer_id)
            | non_empty_fields
            | {"last_updated": last_updated}
        )

    def product(self, product_id: int) -> dict:
        return tables.product(
            product_id,
            product_code=self.choice(
                (f"P{product_id}", "SAME", " SAME", "MUCH_TOO_LONG")
            ),
            product_type="Postpaid" if product_id % 2 else self.choice(TYPES[:-1]),
            monthly_fee=self.choice(("0", "10", "19.90", "45")),
        )

    def assignment(self, cust_prod_id: int) -> dict:
        start = min(self.choices(DAYS, k=2))
        end = self.choice(
            (None, None, start, "9999-12-31", *self.choices(DAYS[5:], k=6))
        )
        product_id = self.choice((None, 99, *range(1, 7), *range(1, 6)))
        customer_id = self.customer_id()
        return tables.assignment(
            cust_prod_id, customer_id, start, end, product_id=product_id
        )

    def invoice(self, billing_id: int) -> dict:
        return tables.invoice(
            billing_id,
            self.customer_id(),
            self.choice(DAYS),
            billing_period_start=self.choice(DAYS),
            total_charge=self.choice(AMOUNTS),
            amount_paid=self.choice((None, *AMOUNTS)),
            payment_date=self.choice((None, *DAYS)),
        )

    def record(self, cdr_id: int) -> dict:
        recent_date = day("2025-08-01") + timedelta(self.randint(0, 35))
        start = parse_timestamp(
            f"{self.choice((recent_date, self.choice(DAYS)))} {self.choice(TIMES_OF_DAY)}"
        )
        end_times = [
            start + timedelta(minutes=minutes) for minutes in (-1, 0, 30, 30, 3000)
        ]
        return tables.record(
            cdr_id,
            self.customer_id(),
            start,
            service_id=self.choice((None, 77, 1, 1, 1, 2, 2, 3, 4)),
            usage_end=self.choice((None, *end_times)),
            quantity=self.choice(QUANTITIES),
            charge=self.choice(CHARGES),
            source_system=self.choice(("switch", "switch ", "")),
        )

    def line(self, line_id: int) -> dict:
        fields = [
            "1",
            "2",
            "3",
            "2025-03-09 02:30:00",
            "2025-03-09 02:31:00",
            "1.0005",
            "2",
        ]
        fields[self.randrange(7)] = self.choice(self.choice(CDR_FIELD_VALUES))
        full_line = "|".join(fields)
        return {
            "line_id": line_id,
            "file_name": f"file{line_id % 3}",
            "line_text": self.choice(
                (None, "", "cdr_id", full_line + "|", full_line[:20], *[full_line] * 30)
            ),
            "received_at": LOAD_TIMESTAMPS[line_id % 3],
        }
