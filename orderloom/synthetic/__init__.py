"""Data for experiments and load tests: synthetic tables of any size, and samples of real tables.

Output is deterministic for the same parameters on any cluster, because every value is a hash of the seed and row.
"""

from orderloom.synthetic.dimensions import (
    generate_brands,
    generate_categories,
    generate_customers,
    generate_products,
    generate_promotion_products,
    generate_promotions,
    generate_sellers,
)
from orderloom.synthetic.facts import (
    generate_order_facts,
    generate_order_items,
    generate_orders,
)
from orderloom.synthetic.positions import dense_key_map
from orderloom.synthetic.sampling import sample_trial_dataset
from orderloom.synthetic.seeding import seed_dimension_tables

__all__ = [
    "dense_key_map",
    "generate_brands",
    "generate_categories",
    "generate_customers",
    "generate_order_facts",
    "generate_order_items",
    "generate_orders",
    "generate_products",
    "generate_promotion_products",
    "generate_promotions",
    "generate_sellers",
    "sample_trial_dataset",
    "seed_dimension_tables",
]
