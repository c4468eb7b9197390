"""Secret scans over document versions, each distinct content scanned once per version of the rules.

The ledger is a Parquet table with one row for every content and rule
version ever scanned, findings or none.  A scan hashes the texts, scans the
contents that the ledger lacks, adds them, and joins the findings back to
every document that has or had the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import apart, read_documents, shared_path, together
from tallyframe.llm.words import frees_memory, text_chunks

#: Raise it with every change of the patterns, so that old contents are scanned again.
RULE_VERSION = 2

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: From the BEGIN line to the END line, hyphens between them included.  A key that is cut off before its END line ends at
#: the first hyphen after its header lines, such as "Proc-Type: 4,ENCRYPTED".
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]+|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s*[A-Z][A-Za-z-]*:[^\n]*\n)*(?:\s*[A-Z][A-Za-z-]*:\s*[^\s-]\S*)*[^-]*)"
)
#: Kind, pattern, the group whose length counts, and its least length.  The first three are the base kinds.
PATTERNS = (
    ("assign", re.compile(_ASSIGN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ("private_key", re.compile(_PRIVATE_KEY), 0, 1),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 30),
    ("prefixed_token", re.compile(r"(?:gh[opsur]_|github_pat_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]+"), 0, 20),
    ("url_login", re.compile(r"(?<![a-z])[a-z]+://[^\s:/@]+:[^\s:/@]+@"), 0, 1),
)
BASE = 3
#: Every text with a finding matches this; it runs at the speed of a single automaton.
_LIKELY = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|-----BEGIN |eyJ[A-Za-z0-9_-]+\.|gh[opsur]_|github_pat_|xox[abprs]-|sk_live_|glpat-|://[^:/@]+:[^:/@]+@"
)
_HEX = re.compile(r"[0-9a-f]{24,}")
LEDGER = "blob string, rule_version int, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding by start, then kind; positions in code points, the end exclusive."""
    found = []
    for kind, (name, pattern, group, least) in enumerate(PATTERNS):
        if name == "hex":  # a whole run of at least 24 is found sooner by asking for that length at once
            pattern = _HEX
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def describe(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{PATTERNS[kind][0]}:{start}:{end}" for start, kind, end in found)


@frees_memory
def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = (0, 0, 0, sha256(b"").hexdigest(), "")
    for chunk in text_chunks(batches):
        rows = [nothing] * chunk.num_rows
        likely = pc.match_substring_regex(chunk["text"], _LIKELY)
        for i in pc.indices_nonzero(likely).to_pylist():
            found = find_secrets(chunk["text"][i].as_py())
            base = [x for x in found if x[1] < BASE]
            counts = [sum(kind == k for _, kind, _ in base) for k in range(BASE)]
            rows[i] = (*counts, sha256(describe(base).encode()).hexdigest(), describe(found))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
        yield pa.RecordBatch.from_arrays(
            [chunk["blob"], pa.array([RULE_VERSION] * chunk.num_rows, pa.int32()), *columns],
            ["blob", "rule_version", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; none if nothing has been written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_documents(docs: DataFrame, ledger_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_assign, n_access, n_hex, base_sha256, spans`` of its text in ``secrets``, a struct.

    ``ledger_path`` keeps the ledger between runs; by default this run has
    one of its own.  A NULL text is the empty content.  Repeated rows stay
    repeated.  Other columns keep their names, whatever they are, but one
    named ``secrets`` gives way to the findings.  A very long text is scanned
    in one piece, in time that grows with its length.  A run that fails
    before the ledger is written leaves it as it was.
    """
    spark = docs.sparkSession
    path = ledger_path or shared_path(docs, "secret-ledger")
    content = F.coalesce(F.col(text_col), F.lit(""))
    seen = read_ledger(spark, path).where(F.col("rule_version") == RULE_VERSION).select("blob")
    contents = docs.select(F.sha2(content, 256).alias("blob"), content.alias("text"))
    if ledger_path:
        contents = contents.join(seen, "blob", "left_anti")
    contents.dropDuplicates(["blob"]).mapInArrow(_scan, LEDGER).write.mode("append").parquet(path)
    findings = (
        read_ledger(spark, path)
        .where(F.col("rule_version") == RULE_VERSION)
        .groupBy("blob")  # two runs at once may both have scanned a content
        .agg(F.max(F.struct("n_assign", "n_access", "n_hex", "base_sha256", "spans")).alias("secrets"))
    )
    columns = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.sha2(content, 256).alias("blob"))
    return rows.join(findings, "blob").select(*(F.col(f"row.`{c}`").alias(c) for c in columns), "secrets")


def redact(docs: DataFrame, ledger_path: str | None = None, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the same columns, every finding in the text replaced by ``mask``; overlapping findings give one.

    A NULL text stays NULL, and repeated rows stay repeated.
    """
    found = scan_documents(apart(docs, text_col), ledger_path)
    spans = F.transform(F.split("secrets.spans", ","), lambda s: F.split(s, ":"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, span):
        a, b = span[1].cast("int"), span[2].cast("int")
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(a - state["at"], F.lit(0)))
        out = F.when(a < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mask)))
        return F.struct(F.greatest(b, state["at"]).alias("at"), out.alias("out"))

    def finish(state):
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    clean = F.when(F.col("secrets.spans") == "", F.col("text")).otherwise(F.aggregate(spans, start, cut, finish))
    return together(found.withColumn("text", clean), docs.columns, text_col)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_documents(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets.*")
