"""Business constants shared by the rules, the scorer and the dashboard."""

# Standard and high-risk (exotic or sanctioned) currency pairs.
ORDINARY_PAIRS = ("EUR/USD", "GBP/EUR", "USD/JPY", "EUR/GBP", "AUD/USD", "USD/CAD")
HIGH_RISK_PAIRS = ("USD/RUB", "EUR/TRY", "USD/VEF", "EUR/ARS")

# Inclusive amount threshold for classifying a payment as massive.
MASSIVE_AMOUNT = 500_000.0

# Injected anomalies: fraction of all rows, and the amount range for each anomaly type.
INJECTED_ANOMALY_RATE = 0.05
INJECTED_MASSIVE_AMOUNT_RANGE = (500_000.0, 5_000_000.0)
INJECTED_EXOTIC_AMOUNT_RANGE = (5_000.0, 50_000.0)

# Number of most recent payments in the context window used to score a micro-batch.
CONTEXT_ROWS = 1000

# Dashboard settings: alarm threshold, alert list length and Spanish display labels.
ALARM_PERCENT = 10
ALERT_LIST_ROWS = 20
ALL_PAIRS_CHOICE = "TODOS"
ANOMALY_CLASS = "Fraude"
NORMAL_CLASS = "Normal"
LOG_LINE_FORMAT = "TX: %s | Envío: %s | Monto: %s | Par: %s"
