"""Class labels and the attack taxonomy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.schema import ATTACK, BENIGN, CLASS_ORDER

# Attack types used to label the capture files.
ATTACK_TYPES = (
    "DDoS",
    "PortScan",
    "Bot",
    "Infiltration",
    "Web Attack - Brute Force",
    "Web Attack - XSS",
    "Web Attack - Sql Injection",
    "FTP-Patator",
    "SSH-Patator",
    "DoS slowloris",
    "DoS Slowhttptest",
    "DoS Hulk",
    "DoS GoldenEye",
    "Heartbleed",
)

# Characters that appear in place of a dash when a label is decoded with the wrong encoding.
MISENCODED_DASHES = "\N{REPLACEMENT CHARACTER}\x96\N{EN DASH}"


def is_attack(label_col: str = "label", trim: bool = False) -> Column:
    """Return true for any label that is not exactly BENIGN; ``trim`` ignores surrounding spaces."""
    return (F.trim(label_col) if trim else F.col(label_col)) != BENIGN


def class_name(attack_flag: Column) -> Column:
    """Map a boolean flag to ATTACK or BENIGN, preserving nulls."""
    return F.when(attack_flag, ATTACK).when(~attack_flag, BENIGN)


def class_code(attack_flag: Column) -> Column:
    """Encode a boolean flag as its class index in ``CLASS_ORDER``."""
    return F.when(attack_flag, CLASS_ORDER.index(ATTACK)).when(
        ~attack_flag, CLASS_ORDER.index(BENIGN)
    )


def decode_class(code: Column) -> Column:
    """Return the class name for a stored class code."""
    return F.get(F.lit(list(CLASS_ORDER)), code)


def attack_type(label_col: str = "label") -> Column:
    """Normalize misencoded dashes in the label, preserving case and whitespace."""
    return F.translate(label_col, MISENCODED_DASHES, "-" * len(MISENCODED_DASHES))


def taxonomy_class(type_name: Column) -> Column:
    """Return the class of a known type, or null for a label outside the taxonomy."""
    return F.when(type_name == BENIGN, BENIGN).when(
        type_name.isin(*ATTACK_TYPES), ATTACK
    )
