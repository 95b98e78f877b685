"""Analytics jobs for sellers, products, promotions, customers, baskets and the order lifecycle."""

from orderloom.analytics.baskets import (
    frequent_product_sets,
    product_centrality,
    product_families,
    products_bought_together,
    similar_products_by_buyers,
)
from orderloom.analytics.customers import (
    customer_cohort_retention,
    customer_value_scores,
    linked_customer_accounts,
)
from orderloom.analytics.estimates import (
    approx_best_sellers,
    approx_order_value_quantiles,
    approx_seller_customers,
)
from orderloom.analytics.lifecycle import order_status_history, status_transition_times
from orderloom.analytics.products import (
    product_revenue_concentration,
    product_stock_cover,
)
from orderloom.analytics.promotions import (
    best_promotion_per_line,
    promotion_sales_uplift,
)
from orderloom.analytics.sellers import (
    seller_cancel_return_rates,
    seller_monthly_growth,
    seller_rolling_revenue,
)

__all__ = [
    "approx_best_sellers",
    "approx_order_value_quantiles",
    "approx_seller_customers",
    "best_promotion_per_line",
    "customer_cohort_retention",
    "customer_value_scores",
    "frequent_product_sets",
    "linked_customer_accounts",
    "order_status_history",
    "product_centrality",
    "product_families",
    "product_revenue_concentration",
    "product_stock_cover",
    "products_bought_together",
    "promotion_sales_uplift",
    "seller_cancel_return_rates",
    "seller_monthly_growth",
    "seller_rolling_revenue",
    "similar_products_by_buyers",
    "status_transition_times",
]
