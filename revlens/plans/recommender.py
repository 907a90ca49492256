"""The item-to-item recommender: factorisation, similarity, neighbour lists.

``RecommenderData`` builds the rating matrix of one input folder once
(checkpointed, since the factorisation reads it several times) and exposes
each step as a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import factorize as fz
from revlens.operators import ratings as rt
from revlens.operators import similarity as sim
from revlens.operators.clean import CLEAN_COLUMNS
from revlens.plans.reviews import load_reviews
from revlens.session import checkpoint_dir
from revlens.sources.tables import read_table

RANK = 10
NEIGHBOURS = 9
DEFAULT_PRODUCT = "B00HQ7ZK2M"


class RecommenderData:
    """The recommender of a folder of input tables, of a clean review table, or of a caller's own ratings.

    ``ratings`` holds ``user_id, product_id, score`` rows past the support
    filters (see ``supported_ratings``).  Cells for which ``hidden`` holds are
    trained as if unrated.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, clean: DataFrame | None = None, ratings: DataFrame | None = None,
                 hidden: Column | None = None):
        self.spark = spark
        self.root = root
        self._clean = clean
        self._ratings = ratings
        self._hidden = hidden

    @cached_property
    def clean(self) -> DataFrame:
        clean = self._clean if self._clean is not None else load_reviews(self.spark, self.root)
        return clean.persist()

    @cached_property
    def ratings(self) -> DataFrame:
        return (rt.active_ratings(self.clean) if self._ratings is None else self._ratings).persist()

    @cached_property
    def index(self) -> DataFrame:
        return rt.typed_index(self.ratings).persist()

    @cached_property
    def cells(self) -> DataFrame:
        checkpoint_dir(self.spark)
        cells = rt.matrix_cells(rt.mean_ratings(self.ratings), self.index)
        if self._hidden is not None:
            cells = cells.withColumn("hidden", self._hidden).withColumn("rating", F.when(F.col("hidden"), 0.0).otherwise(F.col("rating")))
        return cells.checkpoint(eager=True)

    @cached_property
    def sizes(self) -> tuple[int, int]:
        counts = {r["kind"]: r["n"] for r in self.index.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        return int(counts.get("product", 0)), int(counts.get("user", 0))

    @cached_property
    def product_ids(self) -> DataFrame:
        return self.index.where(F.col("kind") == "product").select(
            F.col("idx").alias("product_idx"), rt.plain_id(self.index, "product_id"))

    @cached_property
    def users(self) -> DataFrame:
        return self.index.where(F.col("kind") == "user").select(F.col("idx").alias("user_idx"))

    @cached_property
    def factorization(self) -> fz.Factorization:
        n_products, n_users = self.sizes
        return fz.factorize(self.cells, self.users, n_products, n_users, RANK)

    @cached_property
    def factors(self) -> DataFrame:
        result = self.factorization
        return fz.fix_signs(result.factors, self.product_ids, len(result.singular_values)).persist()

    def randomized_factors(self, seed: int) -> DataFrame:
        n_products, n_users = self.sizes
        result = fz.subspace_factorization(self.cells, self.users, n_products, n_users, RANK,
                                           seed=seed, steps=fz.RANDOMIZED_STEPS)
        return fz.fix_signs(result.factors, self.product_ids, len(result.singular_values))

    @cached_property
    def top(self) -> DataFrame:
        return sim.top_neighbours(self.factors, NEIGHBOURS).persist()

    @cached_property
    def model(self) -> DataFrame:
        return sim.neighbour_lists(self.top)


def train_on_ratings(rows: DataFrame, user: str, product: str, score: str) -> DataFrame:
    """The neighbour list of every supported product of any ratings table, given its three columns.

    ``product_id`` and the ids in ``recommendations`` have the type of the
    product column.  No row is returned when no product has enough support.
    """
    return RecommenderData(rows.sparkSession, ratings=rt.supported_ratings(rows, user, product, score)).model


# Queries over one input folder.

HIDDEN_SEED = 42


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    """For every active reviewer the nine products most similar to any they reviewed, without those."""
    data = RecommenderData(spark, root)
    return sim.recommend_for_users(data.ratings, data.top, NEIGHBOURS)


def recommend_parts(spark: SparkSession, root: str) -> DataFrame:
    """For each part that enough customers ordered, the nine parts most alike in who orders them."""
    orders = read_table(spark, root, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    purchases = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey", "l_quantity").join(orders, "l_orderkey")
    return train_on_ratings(purchases, "o_custkey", "l_partkey", "l_quantity")


def recommender_holdout_hits(spark: SparkSession, root: str, seed: int = HIDDEN_SEED) -> DataFrame:
    """How many hidden (user, product) pairs the recommender finds that is trained without them."""
    data = RecommenderData(spark, root, hidden=rt.hidden_pairs(seed))
    known = data.cells.where(~F.col("hidden"))
    offered = sim.recommend_for_users(known, data.top, NEIGHBOURS).select("user_id", "product_id", F.lit(1).alias("hit"))
    pairs = data.cells.join(offered, ["user_id", "product_id"], "left").agg(
        F.count_if(~F.col("hidden")).alias("n_train"), F.count_if("hidden").alias("n_holdout"),
        F.count_if(F.col("hidden") & F.col("hit").isNotNull()).alias("hits"))
    return pairs.withColumn("hit_rate", F.when(F.col("n_holdout") > 0, F.col("hits") / F.col("n_holdout")))


def singular_values(spark: SparkSession, root: str) -> DataFrame:
    """The largest singular values of the rating matrix, k = 1..10."""
    sigma = RecommenderData(spark, root).factorization.singular_values
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)], "k int, sigma double")


def item_factors(spark: SparkSession, root: str) -> DataFrame:
    """Rank-10 item factors of the exact truncated SVD, with fixed signs."""
    return RecommenderData(spark, root).factors


def item_factors_randomized(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Rank-10 item factors from a seeded randomised subspace iteration."""
    return RecommenderData(spark, root).randomized_factors(seed)


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct products."""
    return sim.all_pairs(RecommenderData(spark, root).factors)


def top_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each product's nine most correlated other products."""
    return RecommenderData(spark, root).top


def train_recommender(spark: SparkSession, root: str) -> DataFrame:
    """The neighbour list of every product: the recommender model."""
    return RecommenderData(spark, root).model


def neighbour_reviews(clean: DataFrame, model: DataFrame, product_id: str) -> DataFrame:
    """Clean reviews of a product (rank 0) and of its listed neighbours (ranks 1..)."""
    listed = model.where(F.col("product_id") == F.lit(product_id))
    ranks = listed.select(F.posexplode(F.concat(F.array("product_id"), F.col("recommendations")))
                          .alias("rank", "ranked_id"))
    # At most one product's list: ten rows.
    return (clean.join(F.broadcast(ranks), clean["product_id"] == ranks["ranked_id"])
                 .select(F.col("rank").cast("int"), *CLEAN_COLUMNS))


def inspect_neighbours(spark: SparkSession, root: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    data = RecommenderData(spark, root)
    return neighbour_reviews(data.clean, data.model, product_id)
