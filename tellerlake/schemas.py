"""Column limits and keys of the warehouse tables and raw sources.

Limits are the character lengths of the warehouse's VARCHAR columns; loads
fail on longer text, and the audit measures every listed column against them.
"""

from __future__ import annotations

# Columns of the raw extracts and their types, for sources that carry text only.
RAW_SCHEMAS: dict[str, str] = {
    "raw_branches": "branch_id bigint, branch_code string, branch_name string, city string, province string, region string, "
                    "branch_type string, open_date string, is_active string",
    "raw_channels": "channel_id bigint, channel_code string, channel_name string, channel_category string, is_digital string, description string",
    "raw_holidays": "holiday_date date, holiday_name string",
    "raw_customers": "customer_id bigint, customer_code string, full_name string, gender string, birth_date string, email string, phone string, "
                     "segment string, job_segment string, city string, province string, registration_date string, branch_id bigint, "
                     "is_active string, credit_score smallint, estimated_salary decimal(18,2), source_line bigint",
    "raw_accounts": "account_id bigint, account_no string, account_type string, product_name string, currency string, open_date string, "
                    "close_date string, status string, interest_rate string, customer_id bigint, branch_id bigint",
    "raw_transactions": "transaction_id bigint, transaction_code string, account_id bigint, customer_id bigint, branch_id bigint, channel_id bigint, "
                        "transaction_date string, transaction_at string, transaction_type string, amount string, balance_before string, "
                        "balance_after string, status string, reference_no string",
    "raw_fraud_labels": "transaction_id bigint, transaction_code string, is_fraud string, fraud_type string, fraud_score string, flagged_at string",
    "raw_churn": "RowNumber bigint, CustomerId bigint, Surname string, CreditScore bigint, Geography string, Gender string, Age bigint, Tenure bigint, "
                 "Balance decimal(18,2), NumOfProducts bigint, HasCrCard bigint, IsActiveMember bigint, EstimatedSalary decimal(18,2), Exited bigint",
    "raw_feed": "TransactionID string, AccountID string, TransactionAmount string, TransactionDate string, TransactionType string, Location string, "
                "DeviceID string, IPAddress string, MerchantID string, Channel string, CustomerAge string, CustomerOccupation string, "
                "TransactionDuration string, LoginAttempts string, AccountBalance string, PreviousTransactionDate string, source_file string, "
                "source_line bigint",
}

# Character limits of the length-limited text columns, per raw source.
RAW_COLUMN_LIMITS: dict[str, dict[str, int]] = {
    "raw_customers": {
        "customer_code": 20, "full_name": 150, "gender": 5, "email": 150, "phone": 20,
        "segment": 20, "job_segment": 100, "city": 100, "province": 100,
    },
    "raw_accounts": {
        "account_no": 50, "account_type": 50, "status": 50, "product_name": 100, "currency": 10,
    },
    "raw_branches": {
        "branch_code": 50, "branch_type": 50, "branch_name": 100, "city": 100, "province": 100,
        "region": 100,
    },
    "raw_channels": {"channel_code": 50, "channel_category": 50, "channel_name": 100},
    "raw_transactions": {
        "transaction_code": 50, "transaction_type": 50, "status": 50, "reference_no": 100,
    },
    "raw_fraud_labels": {"fraud_type": 50},
    "raw_churn": {"Surname": 100, "Geography": 50, "Gender": 10},
    "raw_feed": {
        "TransactionID": 20, "AccountID": 20, "DeviceID": 20, "MerchantID": 20, "IPAddress": 45,
        "TransactionType": 50, "Channel": 50, "Location": 100, "CustomerOccupation": 100,
    },
}

# The same limits on the loaded tables' column names.
TABLE_COLUMN_LIMITS: dict[str, dict[str, int]] = {
    "dim_customers": RAW_COLUMN_LIMITS["raw_customers"],
    "dim_accounts": RAW_COLUMN_LIMITS["raw_accounts"],
    "dim_branches": RAW_COLUMN_LIMITS["raw_branches"],
    "dim_channels": RAW_COLUMN_LIMITS["raw_channels"],
    "fact_transaction": {**RAW_COLUMN_LIMITS["raw_transactions"], "fraud_type": 50},
    "churn_clean": {"surname": 100, "geography": 50, "gender": 10},
    "trx_sample": {
        "transaction_id": 20, "account_id": 20, "device_id": 20, "merchant_id": 20, "ip_address": 45,
        "transaction_type": 50, "channel": 50, "location": 100, "customer_occupation": 100,
    },
}

TABLE_KEYS: dict[str, list[str]] = {
    "dim_channels": ["channel_id"],
    "dim_branches": ["branch_id"],
    "dim_accounts": ["account_id"],
    "dim_date": ["date_id"],
    "dim_customers": ["customer_id"],
    "fact_transaction": ["transaction_id"],
    "churn_clean": ["customer_id"],
    "trx_sample": ["transaction_id"],
}

# Key column of each raw source checked by the key audit.
RAW_KEYS: dict[str, str] = {
    "raw_customers": "customer_id",
    "raw_accounts": "account_id",
    "raw_transactions": "transaction_id",
    "raw_fraud_labels": "transaction_id",
    "raw_churn": "CustomerId",
    "raw_feed": "TransactionID",
}
