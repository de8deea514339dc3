"""Initialization, gradient step, loss and validation error of the joint model, computed on full DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    signum,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from thawline import defaults
from thawline.functions.hashing import digest, random_fraction
from thawline.functions.vectors import (
    array_literal,
    batched_dot,
    subtract_vectors,
    squared_norm,
    multiply_by_matrix,
    vector_sum,
)
from thawline.operators.factors import FactorModel, get_vector_size, gram, prepare_prior
from thawline.operators.gathering import Gathering, cheaper_way
from thawline.operators.joint.settings import Objective
from thawline.operators.ordering import is_among_lowest_digests, exact
from thawline.session import run_concurrently
from thawline.sources.scratch import materialize
from thawline.sources.tables import create_local_dataframe

LOSS_USER_SHARE = 0.02
LOSS_DOC_SHARE = 0.001


def init_user_factors(
    users: DataFrame, dims: int, seed: int = defaults.SEED
) -> DataFrame:
    """Generate a uniform random vector for each distinct `user_id`, mean-centered and normalized to unit length.

    Sampling from (0, 1) is equivalent to sampling from (-1, 1) once columns are centered and rows normalized.
    """
    topics = array_literal(range(dims), "int")
    random_vec = transform(
        topics, lambda topic: random_fraction(seed, "start", "user_id", topic)
    )
    # Ids are much smaller than their vectors, so repartition before generating the vectors.
    ids = (
        users.select("user_id")
        .distinct()
        .repartition(users.sparkSession.sparkContext.defaultParallelism)
    )
    return prepare_prior(materialize(ids).withColumn("vec", random_vec))


def with_predictions(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add `prediction`, the inner product of each pair's user and doc vector."""
    return _with_vectors(pairs, model).drop("p", "q")


def _with_vectors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add each pair's user vector `p`, its doc vector `q` and their `prediction`."""
    users = model.users.selectExpr("user_id", "vec AS p")
    docs = model.docs.selectExpr("doc_id", "vec AS q")
    vectors = {"user_id": users, "doc_id": docs}
    dims = get_vector_size(model.docs)
    key, other_key = cheaper_way(pairs, *vectors, dims)
    joined = Gathering.of(pairs, key, dims).with_both(
        vectors[key], vectors[other_key], other_key
    )
    return joined.select(
        *pairs.columns, "p", "q", batched_dot("p", "q").alias("prediction")
    )


def _residual() -> Column:
    return (col("edits") > 0).cast("double") - col("prediction")


def weighted_error(objective: Objective) -> Column:
    """Return a pair's confidence-weighted squared error, computed from `edits` and `prediction`."""
    return objective.confidence(col("edits")) * _residual() ** 2


def excess_loss_over_unedited(objective: Objective) -> Column:
    """Return a cell's loss minus the loss it would have with no edits."""
    return weighted_error(objective) - col("prediction") ** 2


def joint_topic_step(
    batch: DataFrame,
    model: FactorModel,
    prior: DataFrame,
    rate: float,
    objective: Objective = Objective(),
) -> FactorModel:
    """Run one gradient step on a batch (`user_id`, `doc_id`, `edits`) of any size, updating all factors simultaneously.

    Penalties apply once to each user and doc in the batch; the overlap penalty applies to all docs.
    """
    dims = get_vector_size(model.docs)
    loss_derivative = -2 * objective.confidence(col("edits")) * _residual()
    # Join each pair's vectors only once: the same rows give the loss derivative and both the user and doc gradients.
    derivatives = _with_vectors(batch, model).withColumn("slope", loss_derivative)
    grad_terms = derivatives.selectExpr(
        "*", "explode(array(true, false)) AS on_user"
    ).selectExpr(
        "IF(on_user, user_id, NULL) AS user_id",
        "IF(on_user, NULL, doc_id) AS doc_id",
        "IF(on_user, q, p) AS vec",
        "slope",
    )
    grad_sums, doc_gram = run_concurrently(
        batch.sparkSession,
        lambda: materialize(
            grad_terms.groupBy("user_id", "doc_id").agg(
                vector_sum("vec", dims, "slope").alias("pull")
            )
        ),
        lambda: gram(model.docs, dims),
    )

    def apply_gradients(
        factors: DataFrame, key: str, base_vec: Column, penalty: Column
    ) -> DataFrame:
        gradients = grad_sums.select(key, col("pull").cast("array<double>"))
        delta = zip_with(
            "pull",
            penalty,
            lambda data_grad, penalty_grad: rate * (data_grad + penalty_grad),
        )
        updated_vec = when(isnull("pull"), col("start")).otherwise(
            subtract_vectors("start", delta)
        )
        return (
            factors.withColumn("start", base_vec)
            .join(gradients, key, "left")
            .select(key, updated_vec.alias("vec"))
        )

    user_penalty_grad = transform("vec", lambda p: 2 * objective.user_weight * p)
    doc_penalty_grad = zip_with(
        "vec",
        "prior",
        lambda q, q0: 2 * objective.prior_weight * (q - q0)
        + objective.sparsity_weight * signum(q),
    )
    decorrelated_vec = subtract_vectors(
        "vec", multiply_by_matrix("vec", rate * objective.overlap_pull(doc_gram))
    )
    docs = model.docs.join(prior.select("doc_id", col("vec").alias("prior")), "doc_id")
    return FactorModel(
        users=apply_gradients(model.users, "user_id", col("vec"), user_penalty_grad),
        docs=apply_gradients(docs, "doc_id", decorrelated_vec, doc_penalty_grad),
    )


def in_loss_sample(
    ids: DataFrame, kind: str, share: float, seed: int = defaults.SEED
) -> Column:
    """Return a predicate that selects floor(share * n) of the users or docs, and at least one."""
    key = f"{kind}_id"
    return is_among_lowest_digests(
        ids.select(key),
        digest(seed, f"loss_{kind}", key),
        lambda n: max(1, math.floor(exact(share) * n)),
    )


def training_loss(
    cells: DataFrame,
    model: FactorModel,
    prior: DataFrame,
    objective: Objective = Objective(),
    *,
    user_share: float = 1,
    doc_share: float = 1,
) -> DataFrame:
    """Return one row with the user, prior and data terms of the loss and their `total`.

    The data term covers every pair of sampled users and docs, zeros included, and is not rescaled.
    It needs no cross join: the sum of all squared predictions equals the inner product of the two
    Gram matrices, and only the edited cells need a correction.
    """
    user_filter = (
        lit(True)
        if user_share == 1
        else in_loss_sample(model.users, "user", user_share)
    )
    doc_filter = (
        lit(True) if doc_share == 1 else in_loss_sample(model.docs, "doc", doc_share)
    )
    sampled_model = FactorModel(
        model.users.filter(user_filter), model.docs.filter(doc_filter)
    )
    dims = get_vector_size(model.docs)
    docs_with_prior = model.docs.join(
        prior.select("doc_id", col("vec").alias("prior")), "doc_id"
    )
    edited = with_predictions(cells.filter(user_filter & doc_filter), sampled_model)
    (n_users, user_squares), (n_docs, prior_squares), (excess,), user_gram, doc_gram = (
        run_concurrently(
            cells.sparkSession,
            model.users.agg(
                count_if(user_filter), zeroifnull(F.sum(squared_norm("vec")))
            ).first,
            docs_with_prior.agg(
                count_if(doc_filter),
                zeroifnull(F.sum(squared_norm(subtract_vectors("vec", "prior")))),
            ).first,
            edited.agg(zeroifnull(F.sum(excess_loss_over_unedited(objective)))).first,
            lambda: gram(sampled_model.users, dims),
            lambda: gram(sampled_model.docs, dims),
        )
    )
    data_term = (user_gram * doc_gram).sum() + excess
    terms = (
        objective.user_weight * user_squares,
        objective.prior_weight * prior_squares,
        data_term,
    )
    return create_local_dataframe(
        cells.sparkSession,
        [(n_users, n_docs, *terms, sum(terms))],
        "n_users long, n_docs long, user_term double, prior_term double, data_term double, total double",
    )


def validation_error(
    held_out_cells: DataFrame, model: FactorModel, objective: Objective = Objective()
) -> DataFrame:
    """Return one row with the held-out user and cell counts and the weighted squared error per user."""
    errors = with_predictions(held_out_cells, model).select(
        "user_id", weighted_error(objective).alias("error")
    )
    return errors.agg(
        count_distinct("user_id").alias("n_users"),
        count("*").alias("n_cells"),
        try_divide(F.sum("error"), count_distinct("user_id")).alias("prediction_error"),
    )
