"""Detection of licences in texts: whole licence texts, statements that name a licence, SPDX tags and rights notices.

Whole texts (``licenses/``, one file per licence) are retrieved by MinHash bands
and verified by exact containment. Names must match in full, with variant and version.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("licenses")
# Word pairs per block. Any passage of a licence that is as long lies in two neighbouring blocks,
# so ten bands find it with a chance of 1 - 0.5^10, and a licence text has several passages.
BLOCK = 64
BANDS = 10
RIGHTS = "All-rights-reserved"


def _version(number: str) -> str:
    return r"(?: version| v)?[ v]*" + number.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if number.endswith(".0") else "")


def _names() -> dict[str, str]:
    """Patterns of full licence names by SPDX identifier, for lower-case words with single spaces."""
    names = {"MIT": "(?:mit|expat) licen[sc]e", "ISC": "isc licen[sc]e", "Zlib": "zlib licen[sc]e", "Unlicense": "unlicense",
             "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?",
             "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified) bsd)(?: licen[sc]e)?",
             "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)(?: 1\.0)?(?: universal)?", "BSL-1.0": "boost software licen[sc]e" + _version("1.0")}
    for short, name, numbers in (("Apache", "apache(?: software)?(?: licen[sc]e)?", ("1.1", "2.0")), ("EPL", "(?:eclipse public licen[sc]e|epl)", ("1.0", "2.0")),
                                 ("MPL", "(?:mozilla public licen[sc]e|mpl)", ("1.1", "2.0"))):
        names |= {f"{short}-{n}": name + _version(n) for n in numbers}
    for short, kind, numbers in (("GPL", "general", ("1.0", "2.0", "3.0")), ("LGPL", "(?:lesser|library) general", ("2.0", "2.1", "3.0")),
                                 ("AGPL", "affero general", ("3.0",))):
        full = f"(?:gnu )?{kind} public licen[sc]e"
        published = "(?: as published by the free software foundation(?: either)?)?"
        names |= {f"{short}-{n}": f"(?:{full}(?: {short.lower()})?{published}|(?:gnu )?{short.lower()}){_version(n)}|{_version(n).replace('(?: version| v)?[ v]*', 'version ')} of the {full}"
                  for n in numbers}
    parts = {"NC": "(?:nc|non ?commercial)", "SA": "(?:sa|share ?alike)", "ND": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"}
    for kind in ("", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"):
        name = "(?:cc|creative commons) (?:by|attribution)" + "".join(f" {parts[p]}" for p in kind.split("-")[1:])
        names |= {f"CC-BY{kind}-{n}": name + _version(n) for n in ("1.0", "2.0", "2.5", "3.0", "4.0")}
    return names


NAMES = _names()
# What comes before a name where a text is put under the licence; further licences may follow by "or" and "and".
GRANT = (r"(?:\b(?:under|terms of|conditions of|subject to|licen[sc]e)(?: either)?(?: the| a)?|\G(?: licen[sc]e)?(?: international)?(?: or| and)(?: the)?) "
         rf"({'|'.join(NAMES.values())})(?![.\w])")
SPDX = r"SPDX-License-Identifier:[ \t]*((?:[(]*[A-Za-z][\w.+-]*[)]*)(?:[ \t]+(?:OR|AND|WITH)[ \t]+[(]*[A-Za-z][\w.+-]*[)]*)*+)"


def shingle_hashes(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words, lower-cased, digits and ASCII letters only."""
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9]+", -1), "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) < 2, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(w[i], w[i + 1]))))[0]


def named_licenses(text: Column) -> Column:
    """The licences that statements, SPDX tags and rights notices in a text name, one entry per mention."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), r"\.(?![0-9])", " "), "[^a-z0-9.]+", " ")

    def known(name: Column) -> Column:
        return F.coalesce(*[F.when(name.rlike(f"^(?:{pattern})$"), F.lit(licence)) for licence, pattern in NAMES.items()])

    tags = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda tag: F.regexp_extract_all(
        F.regexp_replace(tag, r"\s+WITH\s+[\w.+-]+|\b(?:OR|AND)\b", " "), F.lit(r"[A-Za-z][\w.-]*"), F.lit(0))))
    notices = F.transform(F.regexp_extract_all(words, F.lit("all rights reserved"), F.lit(0)), lambda _: F.lit(RIGHTS))
    found = F.concat(F.transform(F.regexp_extract_all(words, F.lit(GRANT), F.lit(1)), known),
                     F.transform(tags, lambda t: F.regexp_replace(t, "-(?:only|or-later)$", "")), notices)
    return F.when(text.rlike(r"(?i)licen[sc]e|all\W+rights|under\W"), found).otherwise(F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id`` and ``licenses``, the sorted SPDX identifiers of the licences in each row's text.

    A licence text counts where a window of twice its length holds
    ``containment`` of its word pairs; of several that fit in one place, the
    one with the most pairs there. Licences that such a text itself mentions
    count only where the row names them more often. "All rights reserved" is
    reported as ``All-rights-reserved``. Null and empty texts contain none.
    Repeated rows each get their own result; other columns are ignored.
    """
    spark = docs.sparkSession
    files = spark.createDataFrame([(p.stem, p.read_text()) for p in sorted(TEXTS.glob("*.txt"))], "name string, text string")
    known = files.select("name", shingle_hashes(F.col("text")).alias("h"), named_licenses(F.col("text")).alias("mentions")).collect()
    masks = [r[0] for r in spark.range(BANDS).select(F.xxhash64("id")).collect()]

    def longs(values) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    def retrieved(hashes: Column) -> Column:
        found = F.lit(False)
        for mask in masks:
            wanted = longs(sorted({min(h ^ mask for h in r["h"][i:i + BLOCK]) for r in known for i in range(0, len(r["h"]) - BLOCK + 1, BLOCK)}))
            minima = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(BLOCK)), lambda i: F.array_min(
                F.transform(F.slice(hashes, i, BLOCK), lambda h: h.bitwiseXOR(F.lit(mask)))))
            found = found | F.transform(F.array(minima), lambda m: F.coalesce(F.arrays_overlap(
                F.transform(m, lambda x, i: F.least(x, F.get(m, i + 1))), wanted), F.lit(False)))[0]
        return found

    def fitting(hashes: Column) -> Column:
        """Name, pairs found, start and end of every window that holds a licence text."""
        fits = []
        for r in known:
            own, size = sorted(set(r["h"])), len(r["h"])
            starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(size))
            held = F.transform(starts, lambda i: F.struct(
                F.lit(r["name"]).alias("name"), F.size(F.array_intersect(F.slice(hashes, i, 2 * size), longs(own))).alias("n"),
                i.alias("start"), (i + 2 * size).alias("end")))
            fits.append(F.filter(held, lambda w: w["n"] >= containment * len(own)))
        return F.transform(F.array(F.concat(*fits)), lambda all_fits: F.filter(all_fits, lambda w: ~F.exists(
            all_fits, lambda o: (o["n"] > w["n"]) & (o["start"] < w["end"]) & (w["start"] < o["end"]) & (o["name"] != w["name"]))))[0]

    def merged(texts: Column, named: Column) -> Column:
        mentions = F.flatten(F.array(*[F.when(F.array_contains(texts, r["name"]), F.array(*map(F.lit, r["mentions"]))).otherwise(
            F.array().cast("array<string>")) for r in known if r["mentions"]]))
        extra = F.filter(F.array_distinct(named), lambda n: F.size(F.filter(named, lambda x: x == n)) > F.size(F.filter(mentions, lambda x: x == n)))
        return F.array_sort(F.array_union(texts, extra))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    whole = F.transform(F.array(shingle_hashes(text)), lambda h: F.when(retrieved(h), F.transform(fitting(h), lambda w: w["name"])).otherwise(
        F.array().cast("array<string>")))[0]
    found = F.transform(F.array(F.struct(whole.alias("texts"), named_licenses(text).alias("named"))), lambda x: F.when(
        F.size(x["texts"]) > 0, merged(F.array_distinct(x["texts"]), x["named"])).otherwise(F.array_sort(F.array_distinct(x["named"]))))[0]
    return docs.select("doc_id", found.alias("licenses"))
