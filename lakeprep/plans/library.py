"""Load and normalize a library catalog of books, authors and book-author links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
)

from lakeprep.functions.documents import extract_array, integer_at, string_at
from lakeprep.operators.components import group_by_shared_values
from lakeprep.operators.skew import salted_join
from lakeprep.scratch import materialize, scratch_scope
from lakeprep.sources.datasets import SCHEMAS, read_dataset
from lakeprep.sources.folders import Folder
from lakeprep.sources.loads import LINEAGE_SCHEMA, document_load
from lakeprep.tables.changes import insert, key_sequence
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

AUTHOR_FILES = document_load(
    "library.author_documents", "library/authors/", "raw_author"
)
BOOK_FILES = document_load("library.book_documents", "library/books/", "raw_book")

_CATALOG_SCHEMAS = {
    "book": f"book_uid bigint, title string, year_published decimal(4,0), {LINEAGE_SCHEMA}, batch int",
    "author": "author_uid bigint, first_nm string, last_nm string",
    "book_to_author": SCHEMAS["book_to_author"],
}


def load_authors(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load author files as documents and parse them into typed columns."""
    authors = AUTHOR_FILES.run(folder, warehouse).table.read()
    name_columns = ("first_name", "middle_name", "last_name")
    return authors.select(
        "relative_path",
        "record_number",
        integer_at("raw_author", "$.AUTHOR_UID").alias("author_uid"),
        *(
            string_at("raw_author", f"$.{name.upper()}").alias(name)
            for name in name_columns
        ),
    )


def _author_name_columns() -> list[Column]:
    return [
        string_at("author", f"$.{part}_name").alias(f"{part}_nm")
        for part in ("first", "last")
    ]


def load_book_authors(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load nested book files as documents and flatten them to one row per book and author."""
    books = BOOK_FILES.run(folder, warehouse).table.read()
    books_with_year = books.withColumn(
        "year_published", integer_at("raw_book", "$.year_published")
    )
    exploded_authors = posexplode(extract_array("raw_book", "$.authors")).alias(
        "author_index", "author"
    )
    return books_with_year.select("*", exploded_authors).select(
        "relative_path",
        "record_number",
        "author_index",
        "year_published",
        *_author_name_columns(),
    )


def _catalog_tables(warehouse: Warehouse) -> list[StoredTable]:
    """Get or create the book, author and link tables. The first two generate surrogate keys."""
    return [
        warehouse.table(f"catalog.{name}").create(
            schema,
            properties=key_sequence(f"{name}_uid") if f"{name}_uid" in schema else None,
            if_exists="keep",
        )
        for name, schema in _CATALOG_SCHEMAS.items()
    ]


def _get_last_batch(table: StoredTable) -> int:
    return table.state().properties.get("batch", 1)


@scratch_scope()
def _normalize_batch(warehouse: Warehouse, documents: DataFrame, batch: int) -> None:
    """Insert a batch's books, authors and links, skipping tables that already committed it."""
    books, authors, links = _catalog_tables(warehouse)
    record_key = ["relative_path", "record_number"]
    author_name = struct("first_nm", "last_nm").alias("name")

    def insert_once(table: StoredTable, df: DataFrame, *order_by: str) -> None:
        if _get_last_batch(table) < batch:
            insert(
                table.marked({"batch": batch}),
                df,
                order=list(map(asc_nulls_last, order_by)),
            )

    parsed_books = documents.select(
        *record_key,
        string_at("raw_book", "$.book_title").alias("title"),
        integer_at("raw_book", "$.year_published")
        .try_cast("decimal(4,0)")
        .alias("year_published"),
        lit(batch).alias("batch"),
    )
    insert_once(books, parsed_books, *record_key)

    book_authors = materialize(
        documents.select(
            *record_key, explode(extract_array("raw_book", "$.authors")).alias("author")
        )
        .select(*record_key, *_author_name_columns())
        .dropna(how="all", subset=["first_nm", "last_nm"])
        .select(*record_key, author_name)
        .distinct()
    )
    existing_authors = authors.read().select(author_name)
    new_authors = (
        book_authors.select("name")
        .distinct()
        .join(existing_authors, "name", "left_anti")
    )
    insert_once(authors, new_authors.select("name.*"), "last_nm", "first_nm")

    with_book_uid = book_authors.join(
        books.read().filter(col("batch") == batch), record_key
    )
    new_links = salted_join(
        with_book_uid, authors.read().select(author_name, "author_uid"), ["name"]
    )
    insert_once(links, new_links.select("book_uid", "author_uid"))


def normalize_books(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load new book files into book, author and link tables, and return the joined result.

    Surrogate keys start at 1 and existing authors keep theirs. After a failure at any point, the
    next run resumes batch by batch and assigns the same keys as uninterrupted runs would have.
    """
    raw_table = BOOK_FILES.run(folder, warehouse).table
    books, authors, links = _catalog_tables(warehouse)
    for batch in range(_get_last_batch(links) + 1, raw_table.version() + 1):
        _normalize_batch(warehouse, raw_table.read_added(batch - 1, batch), batch)
    book_authors = salted_join(links.read(), authors.read(), ["author_uid"])
    columns = [
        "book_uid",
        "author_uid",
        "title",
        "year_published",
        "first_nm",
        "last_nm",
    ]
    return books.read().join(book_authors, "book_uid", "left").select(*columns)


def add_books(warehouse: Warehouse, books: DataFrame) -> StoredTable:
    """Insert books, generating surrogate keys in source key order."""
    schema = (
        "book_uid bigint, source_uid bigint, title string, year_published decimal(4,0)"
    )
    table = warehouse.table("library.book")
    table.create(schema, properties=key_sequence("book_uid"), if_exists="keep")
    insert(
        table, books.withColumnRenamed("book_uid", "source_uid"), order=["source_uid"]
    )
    return table


def add_authors(
    warehouse: Warehouse,
    authors: DataFrame,
    start: int | None = None,
    increment: int = 1,
) -> StoredTable:
    """Insert authors, generating missing keys from a sequence in name order.

    A new table's sequence begins at ``start``, which defaults to the maximum input key plus one.
    """
    table = warehouse.table("library.author")
    if not table.exists():
        if start is None:
            start = authors.agg(coalesce(F.max("author_uid") + 1, lit(1))).first()[0]
        schema = f"{SCHEMAS['authors']}, key_drawn boolean"
        table.create(schema, properties=key_sequence("author_uid", start, increment))
    insert(
        table,
        authors.withColumn("key_drawn", col("author_uid").isNull()),
        order=[
            asc_nulls_last(name) for name in ("last_name", "first_name", "middle_name")
        ],
        null_means_omitted=True,
    )
    return table


def book_identity_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_before: int = 2000,
) -> DataFrame:
    """Assign new keys from 1, starting with books published before the year ``first_before``."""
    warehouse = warehouse or Warehouse.temporary(spark)
    books = read_dataset(spark, data_dir, "books")
    is_before_cutoff = (col("year_published") < first_before).eqNullSafe(True)
    add_books(warehouse, books.filter(is_before_cutoff))
    return add_books(warehouse, books.filter(~is_before_cutoff)).read()


def author_sequence_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all authors, with missing keys generated from a sequence."""
    authors = read_dataset(spark, data_dir, "authors")
    return add_authors(warehouse or Warehouse.temporary(spark), authors).read()


def books_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join books to their authors through the link table."""
    links = read_dataset(spark, data_dir, "book_to_author")
    authors, books = (
        read_dataset(spark, data_dir, name) for name in ("authors", "books")
    )
    joined = salted_join(
        salted_join(links, books, ["book_uid"]), authors, ["author_uid"]
    )
    return joined.select("book_uid", *authors.columns, "title", "year_published")


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the co-authorship graph, with its size."""
    links = read_dataset(spark, data_dir, "book_to_author").dropna()
    author_groups = materialize(
        group_by_shared_values(links, "author_uid", ["book_uid"])
    )
    # All authors of a book are in the same component, so count the book under any one of them.
    books = links.groupBy("book_uid").agg(F.min("author_uid").alias("author_uid"))
    group_sizes = (
        author_groups.join(books.groupBy("author_uid").count(), "author_uid", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_authors"), F.sum("count").alias("group_books"))
    )
    return salted_join(author_groups, group_sizes, ["group_id"]).select(
        "author_uid", *group_sizes.columns
    )


# Equivalent DuckDB queries, used to cross-check the results.

RENUMBERED_BOOKS_SQL = """
    SELECT row_number() OVER (ORDER BY (year_published < 2000) IS NOT TRUE, b.book_uid) AS book_uid,
        b.book_uid AS source_uid, title, year_published
    FROM books b"""

KEYED_AUTHORS_SQL = """
    SELECT *, false AS key_drawn FROM authors WHERE author_uid IS NOT NULL
    UNION ALL
    SELECT (SELECT coalesce(max(author_uid), 0) FROM authors)
            + row_number() OVER (ORDER BY last_name, first_name, middle_name),
        first_name, middle_name, last_name, true
    FROM authors WHERE author_uid IS NULL"""

BOOKS_WITH_AUTHORS_SQL = """
    SELECT book_uid, author_uid, first_name, middle_name, last_name, title, year_published
    FROM books JOIN book_to_author USING (book_uid) JOIN authors USING (author_uid)"""
