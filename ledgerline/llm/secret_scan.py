"""Find secrets in every historical version of a text, scanning each text once.

A ledger keeps the findings per content hash (blob) and rule version.  A run
hashes all versions, scans only the blobs that the ledger does not hold for the
current rules, and joins the findings back to every version with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import free_name, stored, table

#: Raise this whenever a rule changes, so that old findings are not reused.
RULE_VERSION = 3
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEY_MARK = re.compile(r"-----(BEGIN|END) [A-Z ]*PRIVATE KEY-----")
#: What belongs to a key without an END line: headers, long runs of base64 and
#: a shorter last line.  Line breaks may be escaped, and lines quoted or indented.
KEY_LINES = re.compile(
    r"""(?:(?:[\s>"'#*,;-]|\\[nr])*+(?:Proc-Type|DEK-Info):[^\n\\]*)*"""
    r"""(?:(?:(?:[\s>"'#*,;-]|\\[nr])*+[A-Za-z0-9+/=]{16,}+)+"""
    r"""(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t>"'#*]*+[A-Za-z0-9+/=]++(?=["',;\x20\t]*+(?:[\r\n]|\\[nr]|\Z)))?)?"""
)
#: What may stand between these lines and the END line: at most short lines of base64.
KEY_REST = re.compile(r"""(?:[\s>"'#*,;-]|\\[nr])*+(?:[A-Za-z0-9+/=]{1,76}+(?:[\x20\t>"'#*,;-]*(?:\r?\n|\\[nr])|\Z|(?=["',;-]))(?:[\s>"'#*,;-]|\\[nr])*+)*""")
#: In the order that decides between spans with the same start.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
HEX_LENGTH = 24
#: Maps each hexadecimal digit to 'x' and every other byte to a space.
HEX_SHAPE = bytes(ord("x") if chr(i) in "0123456789abcdef" else ord(" ") for i in range(256))

LEDGER = "blob string, rule_version int, spans array<struct<kind: string, start: int, end: int>>"


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where private keys stand, each from its BEGIN line through its END line.

    A key ends with its base64 lines if no END line follows them closely; text that
    merely lies between two such lines is no part of a key.
    """
    marks = list(KEY_MARK.finditer(text))
    for mark, following in zip(marks, [*marks[1:], None], strict=True):
        if mark[1] == "BEGIN":
            end = KEY_LINES.match(text, mark.end()).end()
            is_closed = following is not None and following[1] == "END" and KEY_REST.fullmatch(text, end, following.start())
            yield mark.start(), following.end() if is_closed else end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets as (kind, start, end) in code points, by start and then kind.

    Cheap substring tests come first; they only skip texts that no rule can
    match.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    shape = text.encode("latin-1", "replace").translate(HEX_SHAPE)
    if b"x" * HEX_LENGTH in shape:
        found += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= HEX_LENGTH]
    if "PRIVATE KEY" in text:
        found += [("private_key", *span) for span in private_keys(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)]
            for text in batch["text"]
        ]
        yield pd.DataFrame({"blob": batch["blob"], "rule_version": RULE_VERSION, "spans": spans})


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for all contents of ``versions`` that ``ledger`` lacks.

    ``versions`` has ``doc_id``, ``text`` and ``blob`` (see ``addressed``).
    Append the result to the ledger's table to make the next run incremental.
    """
    carriers = versions.groupBy("blob").agg(F.min("doc_id").alias("carrier"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == RULE_VERSION).select("blob")
        carriers = carriers.join(seen, "blob", "left_anti")
    carriers = carriers.select(F.col("blob").alias("new_blob"), "carrier").hint("shuffle_hash")
    unseen = versions.join(
        carriers, versions.doc_id.eqNullSafe(F.col("carrier")) & (versions.blob == F.col("new_blob")), "left_semi"
    )
    found = unseen.select("blob", "text").mapInPandas(_scan, LEDGER)
    return found.dropDuplicates(["blob"])  # versions may share their id as well as their content


def addressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``blob``, the SHA-256 of the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("blob"))


def blobs_with_secrets(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``blob`` and ``spans`` of the contents of ``versions`` that hold secrets."""
    new = stored(update_ledger(versions, ledger), "secret-ledger")
    known = new if ledger is None else new.unionByName(ledger.where(F.col("rule_version") == RULE_VERSION))
    return known.where(F.size("spans") > 0).select("blob", "spans")


def secret_spans(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets per row of ``docs``: ``doc_id`` and ``spans`` (kind, start, end).

    Null and empty texts have none; repeated rows each get their findings; an
    empty table gives no rows; other columns are ignored.
    """
    versions = addressed(docs)
    with_secrets = blobs_with_secrets(versions, ledger)
    no_spans = F.array().cast(with_secrets.schema["spans"].dataType)
    return versions.join(with_secrets, "blob", "left").select("doc_id", F.coalesce("spans", no_spans).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: secrets by kind, and where they are."""
    found = secret_spans(table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
        )

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def documents_without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by its kind in angle brackets.

    Texts keep everything else, and null and empty ones stay as they are; columns
    and rows are those of ``docs``, repeated ones included.  ``n_chars`` is brought
    up to date if present.
    """
    blob, found = free_name(docs, "blob"), free_name(docs, "found")
    secrets = blobs_with_secrets(addressed(docs)).withColumnsRenamed({"blob": blob, "spans": found})
    content = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    joined = docs.withColumn(blob, content).join(secrets, blob, "left")
    masked = F.pandas_udf(mask_secrets, "string")(F.col("text"), F.col(found))
    has_secret = F.col(found).isNotNull()
    columns = {name: F.col(name) for name in docs.columns}
    columns["text"] = F.when(has_secret, masked).otherwise(F.col("text"))
    if "n_chars" in columns:
        n_chars = F.when(has_secret, F.length(masked)).otherwise(F.col("n_chars"))
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def mask_secrets(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with its spans replaced; overlapping spans count as one."""
    masked = []
    for text, found in zip(texts, spans, strict=True):
        if text is None or found is None:
            masked.append(text)
            continue
        parts, at = [], 0
        for span in found:
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"<{span['kind']}>"]
            at = max(at, span["end"])
        masked.append("".join([*parts, text[at:]]))
    return pd.Series(masked, dtype=object)
