"""Statistical and machine learning models trained on the order history."""

from orderloom.learning.anomalies import detect_seller_revenue_anomalies
from orderloom.learning.elasticity import estimate_price_elasticity
from orderloom.learning.forecast import forecast_category_demand
from orderloom.learning.order_loss import predict_order_loss, score_order_loss
from orderloom.learning.recommend import recommend_products
from orderloom.learning.segments import segment_customers

__all__ = [
    "detect_seller_revenue_anomalies",
    "estimate_price_elasticity",
    "forecast_category_demand",
    "predict_order_loss",
    "recommend_products",
    "score_order_loss",
    "segment_customers",
]
