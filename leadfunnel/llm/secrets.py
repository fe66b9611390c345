"""Secret scan with corpus-wide ownership counts.

Each text is searched for credential-like values.  The digest of every value is then counted
over the whole corpus: a value that many owners publish is a copied example, and one that a
single owner publishes looks live.  Values themselves never leave the task that found them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import map_rows
from leadfunnel.session import store

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def looks_random(value: str, least_bits: float = 3.5) -> bool:
    """Letters of both cases and digits, with a high entropy per character."""
    if not (re.search(r"[0-9]", value) and re.search(r"[a-z]", value) and re.search(r"[A-Z]", value)):
        return False
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= least_bits


def find_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """(kind, start, end, value) of each finding; matches of one kind don't overlap.

    ``assign`` is a value of 8 or more characters assigned to a telling name, ``access`` a cloud
    access key id, ``hex`` 32 or more hexadecimal digits.  ``random`` is a random-looking token
    that none of these covers.
    """
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    yield from spans
    for m in RANDOM.finditer(text):
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for _, start, end, _ in spans):
            yield "random", *m.span(), m[0]


def candidates(documents: DataFrame, owner: str) -> DataFrame:
    """(doc_id, owner, kind, start, end, digest) of each finding in the whole texts."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [
            (doc, own, kind, start, end, hashlib.sha256(value.encode()).digest()[:16])
            for doc, own, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "owner", "text")), strict=True)
            for kind, start, end, value in find_secrets(text or "")
        ]
        names = ("doc_id", "owner", "kind", "start", "end", "digest")
        return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(names, [])

    schema = "doc_id long, owner string, kind string, start int, end int, digest binary"
    return map_rows(documents.select("doc_id", F.col(owner).alias("owner"), "text"), lambda: each, schema)


def secret_findings(documents: DataFrame, owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Every finding with the number of documents and owners that hold its value.

    Returns doc_id, kind, start, end (code points, end exclusive), n_repositories, n_owners and
    status: ``example`` when ``example_owners`` or more owners publish the value, else ``live``.
    Each document is a repository of its own, and ``owner`` names the column that says whose
    it is; rows without an owner share one.  ``random`` findings are kept only where they look
    live, since shared ones are mostly checksums and templates.  Null and empty texts have no
    findings, and a repeated row counts once.
    """
    found = store(candidates(documents, owner).distinct(), "secret-candidates")
    owned = found.select("digest", F.coalesce("owner", F.lit("")).alias("owner"), "doc_id").distinct()
    by_owner = owned.groupBy("digest", "owner").agg(F.count("*").alias("n"))
    spread = by_owner.groupBy("digest").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    status = F.when(F.col("n_owners") >= example_owners, "example").otherwise("live")
    return (
        found.join(spread, "digest")
        .select("doc_id", "kind", "start", "end", "n_repositories", "n_owners", status.alias("status"))
        .where("kind != 'random' or status = 'live'")
    )
