"""Licence detection by the digests of texts in a canonical form.

Texts that differ only in case, punctuation, line breaks, copyright lines or
spelling variants have one canonical form, so one equi-join with the digests of
known licences finds them. Both whole documents and single lines are looked up:
a document can be a licence, or can name its licence on a line of its own.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "license_texts"

# Beginnings of words in spellings that count as one; what sets them apart is outside the group, and left out.
VARIANTS = [
    r"((?:sub)?licen)[cs](?=e)",  # licence, license
    r"(acknowledg)e(?=ment)",
    r"(merchant)[ai](?=bility)",
    r"(favo|behavio)u(?=r)",
    r"(organi|recogni|authori)[sz](?=[ei])",
    r"(non) (?=commercial|infringement)",  # non-commercial, noncommercial
    r"(http)s(?= )",
    r"()v(?=\d)",  # v2, 2
]
TERMS_END = "END OF TERMS AND CONDITIONS"
NOTICE_VERBS = r"(?:licen[cs]ed|released|distributed|available) (?=under )"
# Notice lines that name a licence; each goes by the names that follow its identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "New BSD License"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, Version 3", "GNU General Public License, Version 3.0", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3", "GNU AGPL v3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
}
NOTICES = ["Licensed under {}", "Licensed under the {}", "This work is licensed under {}", "This work is licensed under the {}", "License: {}", "SPDX-License-Identifier: {}"]

# Every text worth a lookup as a single line has one of these words.
NOTICE_WORDS = r"(?i)licen[cs]e|permission|permitted|public domain|warranty"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB\xBF\u2000-\u206F\u3000-\u303F]+"
# Prose can begin a line with "copyright" or "(c)" too; in a notice a year, a sign or a placeholder follows.
COPYRIGHT_LINE = r"(?m)^[^\w\n©]*(?:copyright[\s:,]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(?c\)\s*(?:\d{4}|[<\[{])|all rights reserved).*$"

# Copyright statements inside the paragraphs of GNU licences, which line breaks can put anywhere in a line.
COPYRIGHT_STATEMENT = (
    r"(?s)copyright\s+\(c\)\s+(?:[\d,\s-]+free\s+software\s+foundation.{0,200}?(?=everyone\s+is\s+permitted)"
    r"|\S+\s+<?name\s+of\s+author>?|year\s+your\s+name)"
)


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of the full texts kept with the package, bare or under a title, and of notice lines."""
    full = [(p.stem.removesuffix("-notice"), p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    # Long texts have a title of their own; what follows their terms is advice that many copies leave out.
    titled = [(key, f"{name}\n{text}") for key, text in full if len(text) < 5000 for name in NAMES.get(key, [])]
    full += [(key, text[: text.index(TERMS_END) + len(TERMS_END)]) for key, text in full if TERMS_END in text]
    lines = [(key, line.format(name)) for key, names in NAMES.items() for name in names for line in NOTICES]
    return full + titled + lines


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, case, punctuation and what sets equivalent spellings apart."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, ""), COPYRIGHT_LINE, "")
    words = F.split(bare, SEPARATORS)
    # One space before all alternatives: the search looks closer only where a word begins.
    variants = f" (?:{'|'.join([NOTICE_VERBS, *VARIANTS])})"
    kept = "".join(f"${i + 1}" for i in range(len(VARIANTS)))
    return F.trim(F.regexp_replace(F.concat(F.lit(" "), F.array_join(words, " ")), variants, f" {kept}"))


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence that each document is, and those that its lines name.

    Returns ``doc_id, line, digest, license``. Every input row, repeated rows
    included, has a row with ``line`` 0 for the whole text, whose ``license`` is
    null unless the text is that of a known licence. More rows follow for the
    lines, counted from 1, that are a licence notice by themselves. ``digest`` is
    the SHA-256 of the canonical form; null texts count as empty and have no
    licence. Columns other than ``doc_id`` and ``text`` aren't used.

    ``known`` are the (licence, text) pairs to look for. They are a list in
    memory, so the table of their digests is small enough to broadcast.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("license"), F.lit(b).alias("text")) for a, b in known or known_texts()])
    digests = (
        docs.sparkSession.range(1)
        .select(F.explode(pairs).alias("known"))
        .groupBy(F.sha2(canonical(F.col("known.text")), 256).alias("digest"))
        .agg(F.min("known.license").alias("license"))
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct((at + 1).alias("line"), line.alias("text")))
    notices = F.filter(lines, lambda x: F.rlike(x["text"], F.lit(NOTICE_WORDS)))
    whole = F.array(F.struct(F.lit(0).alias("line"), text.alias("text")))
    return (
        docs.select("doc_id", F.explode(F.concat(whole, notices)).alias("unit"))
        .select("doc_id", "unit.line", F.sha2(canonical(F.col("unit.text")), 256).alias("digest"))
        .join(F.broadcast(digests), "digest", "left")
        .where("line = 0 or license is not null")
        .select("doc_id", "line", "digest", "license")
    )
