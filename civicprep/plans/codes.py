"""Integer encodings for classes, statuses and flags."""

from pyspark.sql import SparkSession

from civicprep.operators.encoding import Codes, CodeTable, load_codes
from civicprep.sources.tables import read_table

OPEN, CLOSED = 1, 0
YES = 1
SURVIVED, DIED, UNKNOWN_OUTCOME = 0, 1, 2

# Hazard classes, from least to most severe.
CLASS_CODES = CodeTable({"a": 1, "b": 2, "c": 3}, default=0)

# Shared by the open/closed status and the rent-impairing flag.
FLAG_CODES = CodeTable({"open": OPEN, "y": YES, "close": CLOSED, "n": 0}, default=-1)

# Whether a victim died. Values are not trimmed, so a whitespace-padded flag maps to unknown.
MURDER_CODES = CodeTable(
    {"false": SURVIVED, "true": DIED}, default=UNKNOWN_OUTCOME, trimmed=False
)

# Severity of each status, from 0 (closed) to 10 (most severe). Keys match the spelling in the housing export.
SEVERITY_CODES = CodeTable(
    {
        "violation closed": 0,
        "violation dismissed": 1,
        "certification postponment granted": 2,
        "nov certified on time": 2,
        "nov certified late": 3,
        "certification postponment denied": 4,
        "complied in access area": 4,
        "currentstatus": 5,
        "notice of issuance sent to tenant": 5,
        "defect letter issued": 6,
        "lead docs submitted not acceptable": 6,
        "info nov sent out": 6,
        "nov sent out": 6,
        "first no access to re- inspect violation": 7,
        "second no access to re-inspect violation": 8,
        "false certification": 8,
        "invalid certification": 8,
        "not complied with": 9,
        "downgrade pending inspection": 9,
        "violation open": 9,
        "violation will be reinspected": 9,
        "civ14 mailed": 10,
        "violation reopen": 10,
    },
    default=-1,
)


def load_severity_codes(spark: SparkSession, tables: str) -> Codes:
    """Load severity codes from the ``status_codes`` table, to use in place of the built-in mapping."""
    return load_codes(read_table(spark, tables, "status_codes"), SEVERITY_CODES.default)
