"""Order-independent fingerprints for comparing sets without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_fingerprint(member: str) -> Column:
    """Aggregate distinct members into a count and the XOR of their 128-bit SHA-256 prefixes."""
    digest = f"sha2(CAST({member} AS STRING), 256)"
    hex_words = (f"substr({digest}, {start}, 16)" for start in (1, 17))
    xor_exprs = (
        f"bit_xor(CAST(conv({word}, 16, -10) AS BIGINT))" for word in hex_words
    )
    return F.expr(f"concat_ws(':', count(1), {', '.join(xor_exprs)})")
