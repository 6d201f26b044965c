"""Keys, special columns and relationships of the lender's tables.

    applications                    keyed by APPLICANT_ID
      bureau_credits                keyed by CREDIT_ID: credits at other lenders
        bureau_balances
      prior_applications            keyed by LOAN_ID: prior applications at this lender
        pos_balances
        card_balances
        installment_payments

Time columns are offsets from the application date, so the largest value is the most recent.
"""

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL_COL = "target"
ID_COLUMNS = (APPLICANT_ID, CREDIT_ID, LOAN_ID)

MONTH_COL = "months_balance"
DECISION_DAY_COL = "days_decision"
CREDIT_DAY_COLUMNS = ("days_credit", "days_credit_update")

# Application columns that add little information beyond the other columns.
REDUNDANT_COLUMNS = ("flag_work_phone", "region_rating_client")
DOCUMENT_FLAG_COLUMNS = tuple(f"flag_document_{number}" for number in range(2, 22))
DOCUMENT_COUNT_COL = "flag_documents"
MISSED_PAYMENTS_COL = "num_missed_payments"

# Columns shared by several loan tables, and the per-table suffixes that disambiguate them.
SHARED_LOAN_COLUMNS = (MONTH_COL, "name_contract_status", "sk_dpd", "sk_dpd_def")
LOAN_TABLE_SUFFIXES = {
    "prior_applications": "_prev_app",
    "pos_balances": "_pos_cash",
    "card_balances": "_credit_card",
}
STATEMENT_TABLES = ("pos_balances", "card_balances")

# Maps each history table to its key and the offset columns to order by (as named after suffixing).
HISTORY_TABLES = {
    "bureau_credits": (APPLICANT_ID, CREDIT_DAY_COLUMNS),
    "bureau_balances": (CREDIT_ID, (MONTH_COL,)),
    "prior_applications": (APPLICANT_ID, (DECISION_DAY_COL,)),
    "pos_balances": (LOAN_ID, (MONTH_COL + LOAN_TABLE_SUFFIXES["pos_balances"],)),
    "card_balances": (LOAN_ID, (MONTH_COL + LOAN_TABLE_SUFFIXES["card_balances"],)),
}

# Join keys, the label and ordering columns. These are never pruned, regardless of null rate.
STRUCTURAL_COLUMNS = (
    *ID_COLUMNS,
    LABEL_COL,
    *(offset for _, offsets in HISTORY_TABLES.values() for offset in offsets),
)

# Maps each parent table to its key and the child tables that use it as a foreign key.
TABLE_RELATIONSHIPS = {
    "applications": (APPLICANT_ID, ("bureau_credits", "prior_applications")),
    "bureau_credits": (CREDIT_ID, ("bureau_balances",)),
    "prior_applications": (LOAN_ID, (*STATEMENT_TABLES, "installment_payments")),
}
