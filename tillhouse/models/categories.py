"""Predict a product's category from its name alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.catalog import unlisted_products
from tillhouse.operators.keyed import skew_join, count_by, flag_present, most_frequent
from tillhouse.sources.scratch import Scratch

# Purity exponent that downweights features shared by all categories, such as brands and colours.
_PURITY_POWER = 3


def extract_name_features(name: Column | str) -> Column:
    """Extract distinct lowercased words and character trigrams. Trigrams tolerate misspellings."""
    padded = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
    words = F.regexp_extract_all(padded, F.lit(r"(?=( \S++ ))"), 1)
    return F.array_union(words, F.regexp_extract_all(padded, F.lit("(?s)(?=(...))"), 1))


@dataclass(frozen=True)
class CategoryModel:
    """A voting classifier that weights name features by their frequency and purity per category.

    The model is a table of `(clue, categoria, weight)`, so training is a count and scoring a join.
    """

    votes: DataFrame
    largest_category: DataFrame

    @classmethod
    def fit(cls, catalog: DataFrame) -> "CategoryModel":
        features = catalog.select(
            F.explode(extract_name_features("produto")).alias("clue"), "categoria"
        )
        purity = F.col("products") / (
            F.sum("products").over(Window.partitionBy("clue")) + 1
        )
        # Decimal sums are order-independent, so identical names always get the same prediction.
        weight = (purity**_PURITY_POWER).cast("decimal(7,6)").alias("weight")
        feature_counts = count_by(features, ["clue", "categoria"], "products")
        votes = feature_counts.select("clue", "categoria", weight)
        category_counts = count_by(catalog, ["categoria"], "products")
        return cls(votes, category_counts.agg(most_frequent("categoria", "products")))

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_categoria` to distinct products.

        Falls back to the largest category when no feature matches.
        """
        # A name yields about one feature per character, so key those rows by hash, not full name.
        keyed = products.withColumn("name_hash", F.sha2("produto", 256))
        features = keyed.select(
            "name_hash", F.explode(extract_name_features("produto")).alias("clue")
        )
        top_categories = (
            skew_join(features, self.votes, ["clue"])
            .groupBy("name_hash", "categoria")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("name_hash")
            .agg(most_frequent("categoria", "weight").alias("winner"))
        )
        predicted = F.coalesce("winner", self.largest_category.scalar())
        scored = keyed.join(top_categories, "name_hash", "left")
        return scored.select(*products.columns, predicted.alias("predicted_categoria"))


def propose_categories(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unlisted product's most often declared catalog category and its predicted one."""
    unlisted = flag_present(
        unlisted_products(records, catalog), catalog, ["categoria"], "listed"
    )
    products = (
        unlisted.withColumn("categoria", F.when(F.col("listed"), F.col("categoria")))
        .groupBy("produto")
        .agg(
            F.sum("records").alias("records"),
            most_frequent("categoria", "records").alias("declared_categoria"),
        )
    )
    return CategoryModel.fit(catalog).predict(
        Scratch(records.sparkSession).stage(products)
    )
