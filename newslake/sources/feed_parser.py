"""Parse fetched RSS 2.0 and Atom bodies into entries, as one Spark job.

Bodies are split into ``<item>``/``<entry>`` spans with a regular expression
and numbered in document order by ``posexplode``; each span is repaired (bare
``&`` and ``&nbsp;`` outside CDATA) and parsed by Spark's own XML reader
(``from_xml``).  Spans the reader rejects are kept aside as corrupt items
with their poll and position instead of failing the batch.  Everything runs
in the JVM; no Python worker touches the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.identity import stable_id

# One feed item: an RSS 2.0 <item> or an Atom <entry>, matched lazily.
# Closing tags inside CDATA are text.  Possessive repeats need no stack, however long the item.
_CDATA = r"<!\[CDATA\[.*?\]\]>"
ITEM_PATTERN = "(?s)" + "|".join(
    rf"<{tag}\b[^>]*>(?:[^<]++|{_CDATA}|<(?!/{tag}>))*+</{tag}>" for tag in ("item", "entry")
)
# An ampersand that does not start a character or entity reference.
BARE_AMPERSAND = r"&(?!(?:#[0-9]+|#x[0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);)"
CDATA_OPEN, CDATA_CLOSE = "<![CDATA[", "]]>"

# Fields read from an item; RSS and Atom names side by side.  Elements with
# attributes are structs whose text is ``_VALUE``.
ITEM_SCHEMA = (
    "title string, "
    "link array<struct<_VALUE:string,_href:string,_rel:string>>, "
    "description string, summary string, "
    "pubDate string, published string, "
    "author array<struct<_VALUE:string,name:string>>, `dc:creator` string, "
    "guid string, id string, "
    "category array<struct<_VALUE:string,_domain:string,_term:string,_scheme:string,_label:string>>, "
    "_corrupt_record string"
)

TAG_TYPE = "array<struct<term:string,scheme:string,label:string>>"
MEDIA_TYPE = "array<map<string,string>>"


def _fix_text(text: Column) -> Column:
    nbsp = F.replace(text, F.lit("&nbsp;"), F.lit("\u00a0"))
    return F.regexp_replace(nbsp, BARE_AMPERSAND, "&amp;")


def repair_item(raw: Column) -> Column:
    """Escape bare ``&`` and turn ``&nbsp;`` into U+00A0, leaving CDATA sections untouched."""
    parts = F.split(raw, r"<!\[CDATA\[")

    def fix(part: Column, i: Column) -> Column:
        end = F.instr(part, CDATA_CLOSE)
        inside = F.substring(part, F.lit(1), end + 2)
        outside = F.substring(part, end + 3, F.length(part))
        return (
            F.when(i == 0, _fix_text(part))
            .when(end > 0, F.concat(inside, _fix_text(outside)))
            .otherwise(part)
        )

    return F.array_join(F.transform(parts, fix), CDATA_OPEN)


def _numeric_references(text: Column) -> Column:
    """Replace ``&#38;`` and ``&#x26;`` by their characters; codes that are no character stay out."""
    reference = r"&#(x[0-9a-fA-F]{1,6}|[0-9]{1,7});"

    def char(piece: Column, code: Column) -> Column:
        digits = F.when(code.startswith("x"), F.substring(code, 2, 6)).otherwise(F.conv(code, 10, 16))
        number = F.conv(digits, 16, 10).cast("long")
        known = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        return F.concat(piece, F.when(known, F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")).otherwise(""))

    joined = F.zip_with(F.split(text, reference), F.regexp_extract_all(text, F.lit(reference), 1), lambda piece, code: char(piece, F.coalesce(code, F.lit("0"))))
    return F.when(text.contains("&#"), F.array_join(joined, "")).otherwise(text)


def _unescape(text: Column) -> Column:
    text = _numeric_references(text)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def media_content(raw: Column) -> Column:
    """Attribute maps of each ``media:content`` element, NULL when there is none."""
    markup = F.regexp_replace(raw, "(?s)" + _CDATA, "")
    tags = F.regexp_extract_all(markup, F.lit(r"""<media:content\b((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""), 1)
    attribute = r"""([\w:.\-]+)\s*=\s*("[^"]*"|'[^']*')"""

    def value(quoted: Column) -> Column:
        return _unescape(F.substring(quoted, F.lit(2), F.length(quoted) - 2))

    def attributes(tag: Column) -> Column:
        names = F.regexp_extract_all(tag, F.lit(attribute), 1)
        values = F.transform(F.regexp_extract_all(tag, F.lit(attribute), 2), value)
        pairs = F.zip_with(names, values, lambda name, text: F.struct(name.alias("name"), text.alias("text")))
        # A map takes each name once; an item that repeats an attribute is malformed and set aside later.
        return F.map_from_entries(F.filter(pairs, lambda pair, i: F.array_position(names, pair["name"]) == i + 1))

    maps = F.transform(tags, attributes)
    return F.when(F.size(maps) > 0, maps)


# A comment, or a child element with its name, attributes and content.
_TAG = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_CHILD = rf"(?s)<!--.*?-->|<([^\s/>!?]+)({_TAG})(?:(?<=/>)|((?:[^<]++|{_CDATA}|<(?!/\1\s*>))*+)</\1\s*>)"
NAMED_CHILDREN = (
    "title", "link", "description", "summary", "pubDate", "published", "author", "dc:creator", "guid", "id", "category", "media:content",
)


def _plain_text(content: Column) -> Column:
    """The text of an element without children: CDATA unwrapped, references decoded elsewhere."""
    parts = F.split(content, r"<!\[CDATA\[")

    def text(part: Column, i: Column) -> Column:
        end = F.instr(part, CDATA_CLOSE)
        inside, outside = F.substring(part, F.lit(1), end - 1), F.substring(part, end + 3, F.length(part))
        return F.when((i > 0) & (end > 0), F.concat(inside, _unescape(outside))).otherwise(_unescape(part))

    return F.btrim(F.array_join(F.transform(parts, text), ""), F.lit(" \t\r\n"))


def other_fields(raw: Column) -> Column:
    """Text of every child element that has no column of its own and no children, by tag name; the first of a repeated one."""
    inner = F.regexp_replace(raw, "(?s)^<" + _TAG, "")
    names, contents = (F.regexp_extract_all(inner, F.lit(_CHILD), group) for group in (1, 3))
    children = F.zip_with(names, contents, lambda name, content: F.struct(name.alias("name"), content.alias("content")))
    other = F.filter(children, lambda child: ~child["name"].isin("", *NAMED_CHILDREN))

    def add(found: Column, child: Column) -> Column:
        has_children = F.regexp_replace(child["content"], "(?s)" + _CDATA, "").contains("<")
        new = F.map_concat(found, F.create_map(child["name"], _plain_text(child["content"])))
        return F.when(has_children | F.map_contains_key(found, child["name"]), found).otherwise(new)

    return F.aggregate(other, F.create_map().cast("map<string,string>"), add)


def _link(links: Column) -> Column:
    alternate = F.filter(links, lambda l: l["_href"].isNotNull() & (l["_rel"].isNull() | (l["_rel"] == "alternate")))
    first = F.get(links, 0)
    text = F.when((F.size(links) > 0) & first["_href"].isNull(), F.coalesce(first["_VALUE"], F.lit("")))
    return F.coalesce(F.get(alternate, 0)["_href"], text)


def _author(authors: Column) -> Column:
    first = F.get(authors, 0)
    return F.coalesce(first["_VALUE"], first["name"], F.when(F.size(authors) > 0, F.lit("")))


def _tags(categories: Column) -> Column:
    return F.transform(
        categories,
        lambda c: F.struct(
            F.coalesce(c["_term"], c["_VALUE"], F.lit("")).alias("term"),
            F.coalesce(c["_domain"], c["_scheme"]).alias("scheme"),
            c["_label"].alias("label"),
        ),
    )


# Polls parsed per task when a batch's size is known.
POLLS_PER_TASK = 20


def parse_tasks(spark, polls_count: int | None = None) -> int:
    """Tasks for parsing: every core of the cluster, fewer for a small known batch."""
    cores = spark.sparkContext.defaultParallelism
    if polls_count is None:
        return cores
    return max(1, min(cores, -(-polls_count // POLLS_PER_TASK)))


def successful(polls: DataFrame) -> DataFrame:
    """Polls that brought a body, without the columns that parsing does not need."""
    ok = polls.where(F.col("body").isNotNull() & F.col("http_status").between(200, 299))
    return ok.select("poll_id", "source", "fetched_at", "body")


def item_spans(polls: DataFrame) -> DataFrame:
    """One row per item span of each poll, numbered from 0 in document order."""
    stored = F.col("body").cast("string")
    text = F.when(F.is_valid_utf8(stored), stored).otherwise(F.decode("body", "ISO-8859-1"))
    text = F.regexp_replace(text, "^\ufeff", "")
    return polls.select(
        "poll_id",
        "source",
        "fetched_at",
        F.posexplode(F.regexp_extract_all(text, F.lit(ITEM_PATTERN), 0)).alias("entry_pos", "raw"),
    )


def split_items(polls: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per item span of every successful poll, numbered from 0 in document order.

    Repeated poll rows (same ``poll_id``) are identical copies and count
    once: polls are hash-partitioned by ``poll_id`` into ``tasks`` tasks
    (default :func:`parse_tasks`; a fixed count, so adaptive execution does
    not fold the CPU-heavy parsing into a few tasks) and ``distinct`` removes
    copies within each task by hashing, where a keyed ``dropDuplicates``
    would sort the bodies.  Failed polls, NULL bodies and
    error pages give nothing.  The body is dropped right after the split so
    that later stages carry only item text.
    """
    tasks = tasks or parse_tasks(polls.sparkSession)
    return item_spans(successful(polls).repartition(tasks, "poll_id").distinct())


def parse_items(items: DataFrame) -> DataFrame:
    """Parse item spans; well-formed items get entry fields, others ``corrupt = true``."""
    fixed = repair_item(F.col("raw"))
    x = F.from_xml(fixed, ITEM_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = items.select("poll_id", "entry_pos", "source", "fetched_at", "raw", fixed.alias("fixed"), x.alias("x"))
    x = F.col("x")
    return parsed.select(
        F.col("poll_id").cast("bigint").alias("poll_id"),
        F.col("entry_pos").cast("int").alias("entry_pos"),
        "source",
        "fetched_at",
        x["title"].alias("title"),
        _link(x["link"]).alias("link"),
        F.coalesce(x["description"], x["summary"]).alias("summary"),
        F.coalesce(x["pubDate"], x["published"]).alias("published"),
        F.coalesce(_author(x["author"]), x.getField("dc:creator")).alias("author"),
        F.coalesce(x["guid"], x["id"]).alias("id"),
        _tags(x["category"]).cast(TAG_TYPE).alias("tags"),
        media_content(F.col("fixed")).cast(MEDIA_TYPE).alias("media_content"),
        stable_id(x["title"], F.col("source")).alias("unique_id"),
        other_fields(F.col("fixed")).alias("extras"),
        "raw",
        (x.isNull() | x["_corrupt_record"].isNotNull()).alias("corrupt"),
    )


ENTRY_COLUMNS = (
    "poll_id", "entry_pos", "source", "fetched_at", "title", "link", "summary", "published",
    "author", "id", "tags", "media_content", "unique_id",
)


def entries(parsed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed items in entry shape, with the columns named in ``more``."""
    return parsed.where(~F.col("corrupt")).select(*ENTRY_COLUMNS, *more)


def corrupt_items(parsed: DataFrame) -> DataFrame:
    """Items that are not well-formed XML even after repair, with their poll and position."""
    return parsed.where(F.col("corrupt")).select("poll_id", "entry_pos", "source", "raw")


def parse_feeds(polls: DataFrame) -> DataFrame:
    """Entries of every successful poll, one row per well-formed item."""
    return entries(parse_items(split_items(polls)))
