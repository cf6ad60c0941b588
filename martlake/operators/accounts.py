"""Accounts that belong to one person, found by shared ids, names, phones and e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.text import WHITESPACE_RUN, fold_accents
from martlake.operators.components import connected_components
from martlake.session import materialize


def merge_accounts(customers: DataFrame) -> DataFrame:
    """The person behind every account: ``person_id`` is the smallest of their customer_ids.

    Accounts are linked by one customer_unique_id, by name and phone, or by name and e-mail, and
    links carry on. Each shared value links its accounts to the smallest of them, never all pairs.
    NULL and empty values link nothing.
    """
    name = F.trim(F.regexp_replace(F.lower(fold_accents("customer_name")), WHITESPACE_RUN, " "))
    phone = F.regexp_replace(F.regexp_replace("customer_phone", "[^0-9]", ""), "^0+", "")
    email = F.replace(F.lower(F.trim("customer_email")), F.lit(" at "), F.lit("@"))
    tidy = customers.where("customer_id is not null").select(
        "customer_id", F.col("customer_unique_id").alias("unique_id"), name.alias("name"), phone.alias("phone"), email.alias("email"))

    def trait(kind: str, first: str, second: str):
        return F.when((F.col(first) != "") & (F.col(second) != ""), F.struct(F.lit(kind).alias("kind"), F.col(first).alias("x"), F.col(second).alias("y")))

    traits = materialize(tidy.select("customer_id", F.explode(F.array_compact(F.array(
        trait("id", "unique_id", "unique_id"), trait("phone", "name", "phone"), trait("email", "name", "email")))).alias("trait"))
        .select("customer_id", "trait.*").distinct())
    shared = traits.groupBy("kind", "x", "y").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = traits.join(shared, ["kind", "x", "y"]).select(F.col("customer_id").alias("a"), "b").distinct()
    people = connected_components(links).toDF("customer_id", "person_id")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return (tidy.select("customer_id").distinct().join(people.join(sizes, "person_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"),
                    F.coalesce("account_count", F.lit(1)).cast("long").alias("account_count")))
