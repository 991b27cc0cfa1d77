"""Companies that are kept under several customer accounts, and their sales on one master account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.operators.links import connected_sets
from ledgerstar.plans.conform import city_key, composed
from ledgerstar.session import checkpoint_root, new_work_dir
from ledgerstar.sources.tables import read_star
from ledgerstar.sources.versioned import write_version

_COMPARED = {"company_name": "_name", "city": "_city", "country_code": "_country"}


def comparable(text: str) -> Column:
    """A text in the form that accounts are compared in: lower case, German letters written out, single spaces."""
    return F.nullif(F.trim(F.regexp_replace(city_key(text), r"\s+", " ")), F.lit(""))


def _one_letter_less(name: Column) -> Column:
    """The name itself and every text that it becomes without one of its characters."""
    places = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def similar_companies(customers: DataFrame) -> DataFrame:
    """(a, b): links between companies that are alike but for one character of the name.

    Companies are the distinct compared texts, so accounts of the very same company are one row. Two names that
    differ by one inserted, deleted or replaced character have a text in common that each becomes without one of
    its characters. Only names that share such a text, city, country and legal form are compared.
    """
    names = customers.select("_company", "_city", "_country", "_form", "_stem").distinct()
    keyed = names.withColumn("_key", F.explode(_one_letter_less(F.col("_stem"))))
    other = keyed.select(*(F.col(c).alias(c if c in ("_city", "_country", "_form", "_key") else f"{c}2") for c in keyed.columns))
    return (keyed.join(other, ["_city", "_country", "_form", "_key"])
            .where((F.col("_company") < F.col("_company2")) & (F.levenshtein("_stem", "_stem2") <= 1))
            .select(F.col("_company").alias("a"), F.col("_company2").alias("b")).distinct())


def master_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, master_id, accounts) of every account.

    Accounts belong to the same company if city, country and legal form (the name's last word) are equal and the
    rest of the names differs by one character at most, directly or through others. Texts are compared in lower
    case, composed form, with German letters written out. The account registered first is the master, the smallest
    id of several. An account without company name, city or country stays alone.
    """
    checkpoint_root(customers.sparkSession)
    texts = customers.select("customer_id", "registration_date", *(composed(c).alias(c) for c in _COMPARED))
    compared = texts.select("customer_id", "registration_date", *(comparable(c).alias(name) for c, name in _COMPARED.items()))
    complete = F.col("_name").isNotNull() & F.col("_city").isNotNull() & F.col("_country").isNotNull()
    keys = (compared.withColumn("_form", F.substring_index("_name", " ", -1))
            .withColumn("_stem", F.expr("left(_name, length(_name) - length(_form))"))
            .withColumn("_company", F.when(complete, F.concat_ws("\n", "_country", "_city", "_name"))).checkpoint())
    sets = connected_sets(similar_companies(keys.where("_company is not null"))).withColumnRenamed("node", "_company")
    known = keys.join(sets, "_company", "left").withColumn("_set", F.coalesce("first", "_company", F.concat(F.lit("\n"), "customer_id")))
    first = F.min(F.struct(F.col("registration_date").isNull().alias("_undated"), "registration_date", "customer_id"))
    masters = known.groupBy("_set").agg(first.alias("_first"), F.count(F.lit(1)).alias("accounts"))
    return known.join(masters, "_set").select("customer_id", F.col("_first.customer_id").alias("master_id"), "accounts")


def merge_duplicate_customers(customers: DataFrame, sales: DataFrame, sales_dir: str) -> DataFrame:
    """Find the master account of every customer and store the sales with master accounts as a new version of
    ``sales_dir``. Unknown and null customer ids stay. Returns the accounts.

    Only accounts that move are joined with the sales.
    """
    accounts = master_accounts(customers).checkpoint()
    moved = accounts.where("master_id <> customer_id").select("customer_id", "master_id")
    merged = (sales.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(*sales.columns))
    write_version(merged, sales_dir)
    return accounts


def run_merge_duplicate_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return merge_duplicate_customers(star.customers, star.sales, new_work_dir(spark, "merged_sales"))
