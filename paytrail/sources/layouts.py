"""The three feed layouts: which header each ledger field comes from.

A delivered file belongs to a feed by the folder it lies in. Its header must
contain every header of that feed's layout exactly (case and spaces included;
order free, extra columns allowed). The lines of a file are stored in the
feed's lines table, one column per layout header.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Ledger fields in the order a layout lists them; also the order in which
# missing headers are reported.
LAYOUT_FIELDS = (
    "department",
    "entity",
    "date",
    "expense_type",
    "expense_area",
    "supplier",
    "transaction_number",
    "amount",
    "description",
    "postcode",
)


@dataclass(frozen=True)
class FeedLayout:
    """One feed: its folder (the department), lines table and header mapping.

    ``headers`` maps a ledger field to the CSV header that carries it and
    ``columns`` maps the same field to the column of the lines table. A field
    absent from both (Home Office has no description or postcode) is filled
    by the standardisation rules.
    """

    department: str
    lines_table: str
    headers: dict = field(default_factory=dict)
    columns: dict = field(default_factory=dict)

    def required_headers(self) -> list[str]:
        """Layout headers in layout order, the department column included."""
        return [self.headers[f] for f in LAYOUT_FIELDS if f in self.headers]


# The CSV headers of each department's extract and the lines-table column that
# holds each one. The DfT amount header is space, pound sign, space.
HMRC = FeedLayout(
    department="HMRC",
    lines_table="hmrc_lines",
    headers={
        "department": "Department family",
        "entity": "Entity",
        "date": "Date",
        "expense_type": "Expense type",
        "expense_area": "Expense area",
        "supplier": "Supplier",
        "transaction_number": "Transaction number",
        "amount": "Amount",
        "description": "Description",
        "postcode": "Supplier Postcode",
    },
    columns={
        "department": "department_family",
        "entity": "entity",
        "date": "date",
        "expense_type": "expense_type",
        "expense_area": "expense_area",
        "supplier": "supplier",
        "transaction_number": "transaction_number",
        "amount": "amount",
        "description": "description",
        "postcode": "supplier_postcode",
    },
)

HOME_OFFICE = FeedLayout(
    department="Home Office",
    lines_table="home_office_lines",
    headers={
        "department": "Department",
        "entity": "Entity",
        "date": "Date",
        "expense_type": "Expense Type",
        "expense_area": "Expense Area",
        "supplier": "Supplier",
        "transaction_number": "Transaction Number",
        "amount": "Amount",
    },
    columns={
        "department": "department",
        "entity": "entity",
        "date": "date",
        "expense_type": "expense_type",
        "expense_area": "expense_area",
        "supplier": "supplier",
        "transaction_number": "transaction_number",
        "amount": "amount",
    },
)

DFT = FeedLayout(
    department="DfT",
    lines_table="dft_lines",
    headers={
        "department": "Department Family",
        "entity": "Entity",
        "date": "Date",
        "expense_type": "Expense Type",
        "expense_area": "Expense Area",
        "supplier": "Supplier",
        "transaction_number": "Transaction No",
        "amount": " £ ",
        "description": "Item Text",
        "postcode": "Postal Code",
    },
    columns={
        "department": "department_family",
        "entity": "entity",
        "date": "date",
        "expense_type": "expense_type",
        "expense_area": "expense_area",
        "supplier": "supplier",
        "transaction_number": "transaction_no",
        "amount": "amount_gbp",
        "description": "item_text",
        "postcode": "postal_code",
    },
)

DEFAULT_LAYOUTS: tuple[FeedLayout, ...] = (HMRC, HOME_OFFICE, DFT)


def layout_for(department: str, layouts=DEFAULT_LAYOUTS) -> FeedLayout:
    for layout in layouts:
        if layout.department == department:
            return layout
    raise KeyError(department)
