SELECT customer_id, payment_pct_debit_card, payment_pct_other_bank_credit_card, payment_pct_abc_bank_credit_card,
       payment_pct_cash_upi, payment_pct_metro_wallet, payment_pct_gift_voucher
FROM customer_features
