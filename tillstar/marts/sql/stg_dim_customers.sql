FROM staged_customers
