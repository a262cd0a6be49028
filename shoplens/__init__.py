"""shoplens: real-time shop analytics (active devices, revenue, coupon abuse, sale details, change logs, search) on Spark."""
