"""A tiny hand-worked bordereau: two contracts, three claims, a handful of parties.

Every name, key and amount here is made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from bdxlake.sources.tables import (
    BILLING_SCHEMA,
    BRIDGE_SCHEMA,
    CHECK_SCHEMA,
    CLAIM_SCHEMA,
    PARTY_SCHEMA,
    REGISTER_SCHEMA,
    Tables,
)

KA, SA = "B0001AA_PR_0_1_USD_2023", "B0001AA_PR_1"
KB, SB = "B0002BB_0_0_0_GBP_0", "B0002BB_0_0"
ZERO = Decimal("0.00")
RESERVES = ["Reserve_Indemnity", "Reserve_Fees", "Reserve_Expenses", "Reserve_Attorney_Coverage_Fees",
            "Reserve_Adjusters_Fees", "Reserve_TPA_Fees", "Reserve_Defence_Fees"]


def _claim(id_, umr, risk, section, currency, year, period, coverholder, tpa, status, reserves, stored):
    row = {f.name: None for f in CLAIM_SCHEMA.fields}
    row.update(
        id=id_, modified_on=datetime(2024, 3, 5), Unique_Market_Reference_UMR=umr, Risk_Code=risk,
        Section_No=section, Settlement_Currency=currency, Year_of_Account=year,
        Reporting_Period_End_Date=period, Coverholder_Name=coverholder, TPA_Name=tpa, Claim_Status=status,
        UMR_Risk_Section=stored[0], UMR_Risk_Cat_Section=stored[1], Claim_Reference=f"C{id_}",
    )
    for r in RESERVES:
        row[r] = reserves.get(r, ZERO)
    return tuple(row[f.name] for f in CLAIM_SCHEMA.fields)


def golden_tables(spark) -> Tables:
    claims = [
        _claim(1, "B0001AA", "PR", "1", "USD", 2023, date(2024, 1, 31), "Acme Ltd", "Tasman UK", "open",
               {"Reserve_Indemnity": Decimal("100.00")}, (SA, KA)),
        _claim(2, "B0001AA", "PR", "1", "USD", 2023, date(2024, 2, 29), "Acme Ltd", "Tasman UK", "closed",
               {}, (SA, KA)),
        _claim(3, "B0002BB", None, None, "GBP", None, date(2024, 2, 29), "Acme Inc", "Tasman UK", "Closed",
               {"Reserve_Defence_Fees": Decimal("50.00")}, (SB, KB)),
    ]
    checks = [
        (1, datetime(2024, 3, 6), 1, 0, []),
        (2, datetime(2024, 3, 6), 0, 0, []),
        (3, datetime(2024, 3, 6), 0, 0, []),
    ]
    register = [
        (1, datetime(2024, 1, 1), datetime(2024, 3, 1), "B0001AA", True, True, "PR", "1", None, KA, SA, True, "USD", date(2024, 1, 31)),
        (2, datetime(2024, 1, 1), datetime(2024, 3, 1), "B0002BB", False, True, None, None, None, KB, SB, True, "GBP", date(2024, 2, 29)),
    ]
    parties = [
        ("Coverholder", 1, "Acme", None), ("Coverholder", 2, "Acme Ltd", 1), ("Coverholder", 3, "Acme Inc", 1),
        ("TPA", 1, "Tasman", None), ("TPA", 2, "Tasman UK", 1),
        ("Underwriter", 1, "North", None), ("Underwriter", 2, "North 100", 1),
        ("Underwriter", 3, "South", None), ("Underwriter", 4, "South 200", 3),
    ]
    bridge = [
        ("Coverholder", 2, "B0001AA", "PR", "1", SA, "ACME LTD_" + SA, None),
        ("Coverholder", 3, "B0002BB", "0", "0", SB, "ACME INC_" + SB, None),
        ("TPA", 2, "B0001AA", "PR", "1", SA, "TASMAN UK_" + SA, None),
        ("TPA", 2, "B0002BB", "0", "0", SB, "TASMAN UK_" + SB, None),
        ("Underwriter", 2, "B0001AA", "PR", "1", SA, None, True),
        ("Underwriter", 4, "B0001AA", "PR", "1", SA, None, False),
        ("Underwriter", 4, "B0002BB", "0", "0", SB, None, False),
    ]
    billing = [
        (10 + i, "B0001AA", "PR", None, "1", KA, "Tasman", "Acme", "North 100", d, Decimal(a), datetime(2024, 4, 1))
        for i, (d, a) in enumerate(
            [(date(2023, 12, 31), "10"), (date(2024, 1, 31), "20"), (date(2024, 2, 29), "40"), (date(2024, 3, 31), "80")]
        )
    ] + [(20, "B0002BB", None, None, None, KB, "Tasman", "Acme", "South 200", date(2024, 2, 29), Decimal("5"), datetime(2024, 4, 1))]
    return Tables(
        claims=spark.createDataFrame(claims, CLAIM_SCHEMA),
        checks=spark.createDataFrame(checks, CHECK_SCHEMA),
        billing=spark.createDataFrame(billing, BILLING_SCHEMA),
        register=spark.createDataFrame(register, REGISTER_SCHEMA),
        parties=spark.createDataFrame(parties, PARTY_SCHEMA),
        bridge=spark.createDataFrame(bridge, BRIDGE_SCHEMA),
    )
