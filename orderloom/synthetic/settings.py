"""Table sizes, value ranges and word lists for synthetic data. All ranges are inclusive."""

from datetime import date

SEED = 42
# Fixed reference date used instead of the system clock, so that runs are reproducible.
TODAY = date(2024, 12, 31)

# Row counts used when no size is requested and the source has no matching table.
DEFAULT_SIZES = {
    "brand": 20,
    "seller": 25,
    "shop_customer": 10_000,
    "product": 2_000,
    "promotion": 10,
    "promotion_product": 100,
    "shop_order": 5_000_000,
}

# Default category tree, mapping each root category to its children.
DEFAULT_TAXONOMY = {
    "Electronics": ["Mobile Phones"],
    "Fashion": ["Men's Clothing"],
    "Home & Living": ["Kitchen"],
    "Sports": ["Outdoor Gear"],
    "Beauty": ["Skincare"],
}

HOME_COUNTRY = "Vietnam"
SELLER_TYPES = ("Official", "Marketplace")
RATING_RANGE = (3, 5)
MEMBERSHIP_YEARS = 5
ACTIVE_CUSTOMER_PERCENT = 95

PRICE_RANGE = (100_000, 50_000_000)
LOWEST_DISCOUNT_PRICE_PERCENT = 70
STOCK_RANGE = (0, 500)
CATALOGUE_YEARS = 3
ACTIVE_PRODUCT_PERCENT = 50

PROMOTION_TYPES = ("product", "category", "seller", "flash_sale", "bundle")
DISCOUNT_RANGES = {"percentage": (5, 30), "fixed_amount": (10_000, 200_000)}
PROMOTION_YEARS = 2
PROMOTION_DAYS = (30, 50)
# The campaign names that promotions cycle through.
CAMPAIGN_NAMES = (
    "Payday Picks",
    "Rainy Day Bargains",
    "Stockroom Sweep",
    "Early Bird Hour",
    "Basket Booster",
    "Night Owl Offers",
    "Welcome Back",
    "Fresh on the Shelf",
    "Moving House Helpers",
    "Last Few Left",
)

# The percentage of orders in each status.
STATUS_WEIGHTS = {
    "PLACED": 10,
    "PAID": 15,
    "SHIPPED": 15,
    "DELIVERED": 45,
    "CANCELLED": 10,
    "RETURNED": 5,
}
MIN_GENERATED_LINES = 2
QUANTITY_RANGE = (1, 5)
# Delay in seconds between order_date and created_at, for orders and order lines respectively.
ORDER_ENTRY_DELAY_SECONDS = (0, 3_599)
LINE_ENTRY_DELAY_SECONDS = (0, 1_799)

# A generated name combines one word from each list in the corresponding tuple.
PERSON_NAME_PARTS = (
    "Nguyen Tran Le Pham Hoang Phan Vu Dang Bui Do Ho Ngo Duong Ly".split(),
    "Van Thi Minh Ngoc Duc Thanh Quoc Gia Bao Kim".split(),
    "An Binh Chau Dung Giang Ha Hieu Khanh Lan Linh Long Mai Nam Phuc Quan Son Thao Trang Tuan Yen".split(),
)
COMPANY_NAME_PARTS = (
    "Amber Bamboo Coral Delta Ember Fern Granite Harbour Indigo Jade Lotus Monsoon Orchid Pearl".split(),
    "Bridge Crest Field Gate Grove Lantern Peak River Sail Star Trail Wave".split(),
    "Goods Group Industries Partners Supply Trading Works".split(),
)
PRODUCT_NAME_PARTS = (
    "Classic Compact Deluxe Everyday Foldable Lightweight Portable Rugged Slim Smart Twin Waterproof".split(),
    "Aluminium Bamboo Canvas Ceramic Cotton Glass Leather Linen Oak Rattan Silk Steel".split(),
    "Backpack Blender Brush Case Charger Jacket Kettle Lamp Mat Mirror Racket Speaker Stool Tent".split(),
)
BRAND_COUNTRIES = "Australia Brazil China France Germany India Italy Japan Korea Sweden Thailand Vietnam".split()
