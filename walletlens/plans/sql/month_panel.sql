SELECT customer_id, month_start, month_end, fiscal_year, fiscal_month, fiscal_quarter FROM month_panel
