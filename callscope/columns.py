"""Column roles of the bank-marketing contact data.

These names and their order define the cleaning and modelling recipe: which columns are
mean-filled, which are mode-filled, the order in which the 'unknown' placeholder policy visits
the string columns (order matters, because a drop changes the counts of later columns), and
the seven model inputs in the order they are packed into the feature vector.
"""

KEY = "contact_id"
LOAD_TIME = "loaded_at"
LABEL = "y"

# Placeholder the source uses for an answer the client did not give, and the absolute
# count at which the policy replaces it instead of dropping its rows.
SENTINEL = "unknown"
SENTINEL_THRESHOLD = 100

# Numeric columns: mean-filled, outlier-checked, profiled.
NUMERIC = (
    "age", "duration", "campaign", "pdays", "previous",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
)
DOUBLE_NUMERIC = ("emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed")

# String columns in the order the placeholder policy visits them.
POLICY_ORDER = (
    "job", "marital", "education", "default", "housing",
    "loan", "contact", "month", "day_of_week", "poutcome",
)

# Categorical columns: mode-filled and given frequency-ranked codes.
CATEGORICAL = ("marital", "education", "default", "housing", "loan", "contact", "poutcome")

# The seven model inputs, in feature-vector order.
MODEL_FEATURES = ("duration", "pdays", "previous", "emp_var_rate", "cons_price_idx", "euribor3m", "nr_employed")

# Category codes that enter the correlation profiles (default and poutcome do not).
CORRELATED_CODES = ("marital", "education", "housing", "loan", "contact")

# Label and fifteen features of the pairwise correlation matrix, in display order.
MATRIX_COLUMNS = (
    "y", "age", "marital_index", "education_index", "housing_index", "loan_index",
    "contact_index", "duration", "campaign", "pdays", "previous", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
)

# Features correlated with the label: ten numerics, then five codes.
LABEL_CORRELATION_FEATURES = NUMERIC + tuple(f"{c}_index" for c in CORRELATED_CODES)

# The 21 columns of an uploaded CSV file, in the usual header order.
FEED_COLUMNS = (
    "age", "job", "marital", "education", "default", "housing", "loan", "contact", "month",
    "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y",
)
FEED_INTEGER = ("age", "duration", "campaign", "pdays", "previous", "y")
FEED_DOUBLE = DOUBLE_NUMERIC

CONTACTS_DDL = (
    "contact_id bigint, client_id bigint, campaign_id bigint, contacted_at timestamp, "
    "loaded_at timestamp, age int, job string, marital string, education string, "
    "`default` string, housing string, loan string, contact string, month string, "
    "day_of_week string, duration int, campaign int, pdays int, previous int, "
    "poutcome string, emp_var_rate double, cons_price_idx double, cons_conf_idx double, "
    "euribor3m double, nr_employed double, y int, agent_note string"
)
CONTACT_COLUMNS = (
    "contact_id", "client_id", "campaign_id", "contacted_at", "loaded_at", "age", "job",
    "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week",
    "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate", "cons_price_idx",
    "cons_conf_idx", "euribor3m", "nr_employed", "y", "agent_note",
)

FEED_LINES_DDL = "line_id bigint, file_name string, line_no int, line string"
SCORES_DDL = "score_id bigint, contact_id bigint, model_version string, scored_at timestamp, score double"
