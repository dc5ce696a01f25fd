"""Entity resolution for customer ids that may belong to the same person or household."""

from pyspark.sql import DataFrame

from tierflow.functions.text import ascii_lower, collapse_separators
from tierflow.operators.graphs import connected_components
from tierflow.operators.joins import with_group_totals
from tierflow.operators.similarity import find_similar_pairs
from tierflow.storage.scratch import materialise


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared email or address.

    Customers sharing a value are linked to the lowest id among them rather than pairwise.
    """
    normalised = materialise(
        customers.selectExpr(
            "id",
            *(
                f"{ascii_lower(f'trim({name})')} AS {name}"
                for name in ("email", "address")
            ),
        )
    )
    attributes = normalised.unpivot("id", ["email", "address"], "kind", "value").filter(
        "value != ''"
    )
    attributes = attributes.selectExpr("id AS src", "struct(kind, value) AS detail")
    components = connected_components(
        with_group_totals(attributes, "detail", ["min(src) AS dst"])
    )
    members = normalised.join(
        components.toDF("id", "component"), "id", "left"
    ).selectExpr("id", "coalesce(component, id) AS cluster_id")
    return with_group_totals(members, "cluster_id", ["count(*) AS cluster_size"])


def find_similar_customers(customers: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find near-duplicate customer pairs by trigram similarity of name and address."""
    text_expr = collapse_separators(ascii_lower("concat(full_name, ' ', address)"))
    return find_similar_pairs(
        customers.selectExpr("id", f"{text_expr} AS text"), threshold
    )
