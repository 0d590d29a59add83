"""The language of web pages, from their text, what they declare, their address and their host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import save, unpack

#: Groups of three bytes are counted in two to the power of this many classes.
CLASS_BITS = 14

#: Overlapping groups repeat each other's evidence, so each counts for this share of its own.
WEIGHT = 1 / 3

#: The pages that a domain's shares add to those of its host, and the whole table's to those of a domain.
PRIOR_PAGES = 5.0

SCRIPT = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
TAG = r"<[^>]*>|&#?\w+;"


def _classes(text: str) -> np.ndarray:
    """The class of each group of three bytes in a text, in lower case."""
    x = np.frombuffer(f" {text} ".lower().encode(), np.uint8).astype(np.uint32)
    groups = x[:-2] << 16 | x[1:-1] << 8 | x[2:] if len(x) > 2 else x[:0]
    return (groups * np.uint32(0x9E3779B1)) >> np.uint32(32 - CLASS_BITS)


def count_groups(texts: DataFrame) -> dict[str, np.ndarray]:
    """For each ``lang``, how often each class of three bytes occurs in all its texts; rows without one are left out.

    Every task adds up its texts, so what is collected depends on the number of
    languages and classes, not on that of the texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found = np.bincount(_classes(text), minlength=1 << CLASS_BITS)
                total[lang] = total[lang] + found if lang in total else found
        for lang, counts in total.items():
            used = np.nonzero(counts)[0]
            yield pd.DataFrame({"lang": lang, "class": used, "n": counts[used]})

    counts = texts.select("lang", "text").dropna().mapInPandas(count, "lang string, class int, n long")
    per_lang = counts.groupBy("lang", "class").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("class", "n")).alias("counts"))
    out = {}
    for lang, pairs in per_lang.orderBy("lang").collect():
        out[lang] = np.zeros(1 << CLASS_BITS)
        out[lang][[p["class"] for p in pairs]] = [p["n"] for p in pairs]
    return out


def visible_text(html: Column) -> Column:
    """What a reader sees of a page: its source without scripts, styles, comments, tags and character references."""
    return F.regexp_replace(F.regexp_replace(html, SCRIPT, " "), TAG, " ")


def _times(n: int, item: object) -> Column:
    return F.array(*[item(i) for i in range(n)])


def _scaled(values: Column) -> Column:
    """Values divided by their sum."""
    return F.transform(values, lambda x: x / F.aggregate(values, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, texts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given columns of ``pages`` (all by default) with ``lang``, its ``probability`` and what it rests on.

    ``texts`` has example texts with their ``lang``. A page's ``html`` gives the likelihood
    of its text in each language, by the groups of three bytes in it. From these,
    grouped sums over all pages estimate how often pages of a language declare
    each language in their markup and have each address suffix (a language code
    that begins the path, or else the last part of the host), and the languages'
    shares on each host. The shares of a host with few pages lean on those of its
    domain, and these on all pages. Bayes' rule combines everything.

    ``text_lang`` is the best guess from the text alone. Pages without html or address
    are judged by what is left. Repeated rows are judged alike; columns of the same names
    are replaced. Without example texts there is no language to choose, and ``lang`` is NULL.
    """
    counts = count_groups(texts)
    langs = [*counts]
    n = len(langs)
    shares = np.stack([(c + 0.5) / (c + 0.5).sum() for c in counts.values()]) if n else np.ones((0, 1 << CLASS_BITS))
    weights = WEIGHT * np.log(shares)

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        logs = [weights[:, _classes(x or "")].sum(axis=1) for x in texts]
        return pd.Series([np.exp(x - x.max(initial=-np.inf)) / np.exp(x - x.max(initial=-np.inf)).sum() for x in logs], dtype=object)

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(
        F.struct(*(columns or pages.columns)).alias("row"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        F.coalesce(F.lower(F.regexp_extract("url", r"://[^/?#]*/([A-Za-z]{2})(?:[/?#]|$)", 1)), F.lit("")).alias("path"),
        chances(visible_text(F.col("html"))).alias("by_text"),
    )
    rows = rows.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    rows = save(rows.withColumn("suffix", F.when(F.col("path") != "", F.col("path")).otherwise(F.regexp_extract("host", r"\.([^.]+)$", 1))))

    def sums(*by: str) -> DataFrame:
        return rows.groupBy(*by).agg(_times(n, lambda i: F.sum(F.get("by_text", F.lit(i)))).cast("array<double>").alias("sums"))

    everywhere = F.lit([float(x or 0) + 1 for x in (sums().first()[0] or [])]).cast("array<double>")

    def evidence(name: str) -> DataFrame:
        """How likely each value of a column is on pages of each language."""
        return save(sums(name).select(F.col(name), F.zip_with("sums", everywhere, lambda x, all_pages: (x + 0.1) / all_pages).alias(f"by_{name}")))

    domains = sums("domain").select("domain", F.zip_with("sums", _scaled(everywhere), lambda x, share: x + PRIOR_PAGES * share).alias("domain_sums"))
    hosts = save(sums("host", "domain").join(save(domains), "domain").select("host", F.col("sums").alias("host_sums"), _scaled(F.col("domain_sums")).alias("domain_shares")))
    found = rows.join(evidence("declared"), "declared").join(evidence("suffix"), "suffix").join(hosts, "host")
    # A page's own text must not count twice, so the host's sums are taken without it.
    prior = _times(n, lambda i: F.greatest(F.get("host_sums", F.lit(i)) - F.get("by_text", F.lit(i)), F.lit(0.0)) + PRIOR_PAGES * F.get("domain_shares", F.lit(i)))
    product = _times(n, lambda i: (F.get("by_text", F.lit(i)) + 1e-12) * F.get("by_declared", F.lit(i)) * F.get("by_suffix", F.lit(i)) * F.get("prior", F.lit(i)))
    found = found.withColumn("prior", prior.cast("array<double>")).withColumn("chances", _scaled(product.cast("array<double>")))
    names = F.lit(langs).cast("array<string>")

    def best(values: str) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    return unpack(found, lang=best("chances"), probability=F.array_max("chances"), text_lang=best("by_text"), declared=F.nullif("declared", F.lit("")), host=F.nullif("host", F.lit("")))
