SELECT * FROM {{silver_transactions}} WHERE category = 'home/garden'
