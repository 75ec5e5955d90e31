"""Dropping lines whose template recurs across texts.

Lines are parsed by a tree of fixed depth, as log messages are: first by their
number of tokens, then by their leading quarter of tokens. Tokens that hold a
digit count as a number, whatever it is. In a leaf, a line has one template for
all its tokens and, if it has no numbers, one for each later quarter that may be
a variable field, such as a name. So "Posted by Ann in the public forum" has the template "Posted by
<*> <*> the public forum". Lines without a letter outside numbers have none.

A template is boilerplate if it stands in several different texts that are
otherwise their own, and in more than chance would put it in: a line of one or
two words turns up in many texts, and in more of them the larger the table.
Copies say nothing about it: texts with the same lines count once, and edited
copies, which have most of their running text in common with others, don't
count. What is boilerplate goes from every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.workspace import materialize

VARIABLE = r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+"
PARTS = 4
# A template needs as many texts as there are, divided by this for every token that it fixes, less one for a field.
TEXTS_PER_TOKEN = 50
# Kept in a template's last bits: from so many fixed tokens on, chance plays no part.
MOST_EVIDENCE = 15
# Lines with fewer tokens, as in menus, are no running text.
RUNNING = 8


def parsed_lines(text: Column) -> Column:
    """For each line its ``size`` in characters if it is running text, else 0, and its ``templates`` as numbers."""
    masked = F.split(F.regexp_replace(text, VARIABLE, "<*>"), "\n")
    words = F.transform(masked, lambda line: F.when(line.rlike(r"\p{L}"), F.split(F.trim(line, F.lit(" \t\r")), " ")))

    def parts(tokens: Column) -> Column:
        ends = [F.ceil(F.size(tokens) * k / PARTS).cast("int") for k in range(PARTS + 1)]
        codes = [F.xxhash64(F.slice(tokens, a + 1, b - a)) for a, b in zip(ends, ends[1:])]
        return F.when(tokens.isNotNull(), F.struct(F.size(tokens).alias("n"), F.array_contains(tokens, "<*>").alias("numbers"), *[c.alias(f"c{k}") for k, c in enumerate(codes)]))

    def template(line: Column, field: int | None) -> Column:
        codes = [F.lit(0) if k == field else line[f"c{k}"] for k in range(PARTS)]
        # A field takes a quarter of the tokens, and its freedom one more.
        evidence = line["n"] if field is None else line["n"] - F.ceil(line["n"] / PARTS) - 1
        evidence = F.least(evidence, F.lit(MOST_EVIDENCE)).cast("bigint")
        return F.shiftleft(F.shiftright(F.xxhash64(line["n"], *codes), 4), 4).bitwiseOR(evidence)

    def templates(line: Column) -> Column:
        whole = F.array(template(line, None))
        return F.when((line["n"] >= PARTS) & ~line["numbers"], F.concat(whole, F.array(*[template(line, k) for k in range(1, PARTS)]))).when(line.isNotNull(), whole)

    kinds = F.transform(F.transform(words, parts), lambda line: F.struct((F.coalesce(line["n"], F.lit(0)) >= RUNNING).alias("running"), templates(line).alias("templates")))
    sizes = F.transform(F.split(text, "\n"), F.length)
    return F.zip_with(kinds, sizes, lambda kind, size: F.struct(F.when(kind["running"], size).otherwise(0).alias("size"), kind["templates"].alias("templates")))


def recurring_templates(parsed: DataFrame, min_texts: int, max_share: float) -> DataFrame:
    """Templates that are boilerplate, from rows of ``lines`` and ``total``, the characters of the text."""
    texts = materialize(parsed.select(F.xxhash64("lines.templates").alias("text"), "lines", "total").dropDuplicates(["text"]))
    every = F.array_distinct(F.flatten(F.filter("lines.templates", lambda t: t.isNotNull())))
    shared = materialize(texts.select(F.explode(every).alias("template")).groupBy("template").count().where(F.col("count") >= 2).select("template"))
    share = F.try_divide(F.col("line.size"), F.col("total")).cast("float").alias("share")
    lines = texts.select("text", "total", F.posexplode("lines").alias("place", "line")).select("text", "place", share, F.explode("line.templates").alias("template"))
    in_common = lines.join(shared, "template").groupBy("text").agg(F.collect_set(F.struct("place", "share")).alias("shares"), F.collect_set("template").alias("templates"))
    in_all = F.aggregate("shares", F.lit(0.0), lambda a, line: a + line["share"])
    own = in_common.where(in_all <= max_share).select(F.explode("templates").alias("template"))
    by_chance = texts.count() / F.pow(F.lit(float(TEXTS_PER_TOKEN)), F.col("template").bitwiseAND(F.lit(MOST_EVIDENCE)))
    return own.groupBy("template").count().where(F.col("count") >= F.greatest(F.lit(float(min_texts)), by_chance)).select("template")


def drop_recurring_lines(docs: DataFrame, min_texts: int = 3, max_share: float = 0.5, key: str = "doc_id", text: str = "text", dropped: str | None = None) -> DataFrame:
    """``docs`` without the lines whose template recurs in at least ``min_texts`` different texts.

    Texts of which more than ``max_share`` is running text that others have too
    are taken for copies and don't count, but lose such lines as well. Null and
    empty texts, and rows without a key, stay as they are; rows may share a key.
    All columns pass through; ``dropped`` names a column for the number of lines
    dropped (an existing one of that name is replaced).
    """
    code = F.xxhash64(text)
    parsed = materialize(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), code.alias("code"), parsed_lines(F.col(text)).alias("lines"), F.length(text).alias("total")))
    recurring = materialize(recurring_templates(parsed, min_texts, max_share))
    lines = parsed.select("id", "code", F.posexplode("lines.templates").alias("line", "templates")).select("id", "code", "line", F.explode("templates").alias("template"))
    going = lines.join(recurring, "template").groupBy("id", "code").agg(F.collect_set("line").alias("going"))
    # The row travels as one column, so that no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), code.alias("code"))
    out = rows.join(going, ["id", "code"], "left")
    old = F.col("row")[text]
    rest = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("going", i)), "\n")
    columns = {name: F.col("row")[name] for name in docs.columns} | {text: F.when(F.col("going").isNull(), old).otherwise(rest)}
    if dropped:
        columns[dropped] = F.coalesce(F.size("going"), F.lit(0))
    return out.select(*[column.alias(name) for name, column in columns.items()])
