"""Names and fixed parameters shared by every job."""

# Identifies one returned item.  Transaction ids are numbered per retailer,
# so every join on a transaction also carries the retailer.
KEY = ("retailer_id", "transaction_id", "item_id")

# The twelve model features, in the order the models consume them.
FEATURES = (
    "return_rate",
    "num_pur",
    "num_ret",
    "amt_ret",
    "amount",
    "num_true_ret",
    "return_to_purchase_ratio",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "avg_return_amount",
    "high_value_return_flag",
)

# Model inputs: the twelve features plus the no-history flag.
MODEL_INPUTS = FEATURES + ("is_first_return",)

# The seven columns the feature job adds to model_data, in output order.
ENGINEERED = (
    "num_true_ret",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "return_to_purchase_ratio",
    "avg_return_amount",
    "high_value_return_flag",
)

LABEL = "return_fraud"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A return made less than five minutes after its purchase is a cashier void.
QUICK_VOID_SECONDS = 300
HISTORY_DAYS = 365
RECENT_DAYS = 90

HIGH_VALUE_SHARE = 0.1
DECISION_THRESHOLD = 0.5
TEST_SHARE = 0.2
N_FOLDS = 5
SEED = 42
GAIN_PER_CATCH = 150.0
COST_PER_FALSE_ALARM = 50.0

# Model names in comparison order; a tie on F1 goes to the earlier name.
MODEL_ORDER = ("baseline", "logistic_regression", "random_forest", "boosted_trees")

# Allowed range of each uploaded feature, inclusive; None means unbounded.
FEATURE_BOUNDS = {
    "return_rate": (0.0, 1.0),
    "num_pur": (0.0, None),
    "num_ret": (0.0, None),
    "amt_ret": (0.0, None),
    "amount": (-3000.0, None),
    "num_true_ret": (0.0, None),
    "return_to_purchase_ratio": (0.0, None),
    "days_since_last_return": (0.0, None),
    "item_repeat_return_ratio": (0.0, 1.0),
    "return_acceleration": (-10.0, 10.0),
    "avg_return_amount": (0.0, None),
    "high_value_return_flag": (0.0, 1.0),
}
