fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
