"""Column lists of each layer, in order, as (name, Spark SQL type)."""

BRONZE = (
    ("unique_id", "string"), ("source", "string"), ("title", "string"), ("link", "string"),
    ("summary", "string"), ("published", "string"), ("author", "string"), ("id", "string"),
    ("tags", "string"), ("media_content", "string"), ("load_date_time", "timestamp"), ("load_date", "date"),
)

# As stored: with every further text field that a feed sent, by its name there.
BRONZE_STORED = BRONZE + (("extras", "map<string,string>"),)

SILVER = (
    ("unique_id", "string"), ("source", "string"), ("title", "string"), ("link", "string"),
    ("summary", "string"), ("author", "string"), ("media_content", "string"), ("tags", "string"),
    ("id", "string"), ("published", "string"), ("load_date_time", "timestamp"), ("load_date", "date"),
    ("pub_date", "timestamp"), ("term1", "string"), ("term2", "string"), ("transform_date", "date"),
)

GOLD = SILVER + (("text_for_analysis", "string"), ("sentiment", "string"), ("score", "double"))

# Serving shape: gold without tags, id and published, plus the local publication day.
SERVING = tuple(c for c in GOLD if c[0] not in ("tags", "id", "published")) + (("pubDate", "date"),)


def names(schema) -> list[str]:
    return [name for name, _ in schema]


def ddl(schema) -> str:
    """The schema as a DDL string, for empty frames and stream readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema)
