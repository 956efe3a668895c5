"""Column names of the transaction feed and the report tables."""

from __future__ import annotations

# The 33 business fields of a transaction, in the feed's header order, as
# snake-case column names.
BUSINESS_FIELDS: tuple[str, ...] = (
    "day", "sales_date", "account_id", "sap_relation", "industry",
    "number_of_employees", "business", "market_unit", "region", "country",
    "checkout_type", "contract_end_date", "contract_start_date",
    "functional_area", "internal_account_classification", "material",
    "product_id", "material_name", "material_type", "order_type",
    "portfolio_category", "renewal_status", "renewal_type", "rev_type",
    "sales_document_no_1", "sales_order_no", "selling_motion", "store",
    "net_value_calculated", "number_of_transactions", "tsc",
    "net_value_ge_9000", "net_value_eq_0",
)

# The same 33 fields in the order the cleaning job reads and writes them.
CLEANING_ORDER: tuple[str, ...] = (
    "sales_date", "account_id", "business", "checkout_type",
    "contract_end_date", "contract_start_date", "country", "functional_area",
    "internal_account_classification", "market_unit", "material",
    "material_name", "material_type", "order_type", "portfolio_category",
    "region", "renewal_status", "renewal_type", "rev_type",
    "sales_document_no_1", "sales_order_no", "selling_motion", "store",
    "net_value_calculated", "number_of_transactions", "day", "sap_relation",
    "number_of_employees", "product_id", "tsc", "net_value_ge_9000",
    "net_value_eq_0", "industry",
)

# Header names of the transaction CSV files, in header order, each with the
# column name it lands under.
TRANSACTION_HEADER: tuple[tuple[str, str], ...] = (
    ("Day", "day"), ("SalesDate", "sales_date"), ("AccountId", "account_id"),
    ("SAPRelation", "sap_relation"), ("Industry", "industry"),
    ("NumberOfEmployees", "number_of_employees"), ("Business", "business"),
    ("MarketUnit", "market_unit"), ("Region", "region"), ("Country", "country"),
    ("CheckoutType", "checkout_type"), ("ContractEndDate", "contract_end_date"),
    ("ContractStartDate", "contract_start_date"),
    ("FunctionalArea", "functional_area"),
    ("InternalAccountClassification", "internal_account_classification"),
    ("Material", "material"), ("ProductId", "product_id"),
    ("MaterialName", "material_name"), ("MaterialType", "material_type"),
    ("OrderType", "order_type"), ("PortfolioCategory", "portfolio_category"),
    ("RenewalStatus", "renewal_status"), ("RenewalType", "renewal_type"),
    ("RevType", "rev_type"), ("SalesDocumentNo_1", "sales_document_no_1"),
    ("SalesOrderNo", "sales_order_no"), ("SellingMotion", "selling_motion"),
    ("Store", "store"), ("NetValueCalculated", "net_value_calculated"),
    ("Number of transactions", "number_of_transactions"), ("TSC", "tsc"),
    ("NetValue >=9000", "net_value_ge_9000"), ("NetValue=0", "net_value_eq_0"),
    ("Currency", "currency"),
)

# Header names of the web-analytics and marketing feed files.
ADOBE_ANALYTICS_HEADER: tuple[tuple[str, str], ...] = (
    ("VisitDate", "visit_date"), ("AccountId", "account_id"), ("Page", "page"),
    ("Visits", "visits"), ("Bounces", "bounces"),
)
MARKETO_HEADER: tuple[tuple[str, str], ...] = (
    ("LeadId", "lead_id"), ("Campaign", "campaign"), ("Status", "status"),
    ("ActivityDate", "activity_date"),
)

# Columns that describe a delivery on the transaction topic.
DELIVERY_FIELDS: tuple[str, ...] = ("pk", "kafka_partition", "kafka_offset", "arrived_at")

# Arrival order of transaction deliveries.
ARRIVAL_ORDER: tuple[str, ...] = ("arrived_at", "kafka_partition", "kafka_offset")

# Typed report row: the six report fields, typed.
REPORT_FIELDS: tuple[str, ...] = ("period", "net_value", "is_tsc", "is_peak", "basis", "portfolio")

# Exchange layout of a report: six strings, in file order, with the header
# names used in the CSV files.
REPORT_TEXT_FIELDS: tuple[tuple[str, str], ...] = (
    ("SalesDate", "sales_date"), ("NetValueCalculated", "net_value_calculated"),
    ("TSC", "tsc"), ("NetValue >=9000", "net_value_ge_9000"),
    ("ForecastBasis", "forecast_basis"), ("PortfolioCategory", "portfolio_category"),
)
