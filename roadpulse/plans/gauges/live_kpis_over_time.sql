SELECT * FROM {{kpis_over_time}}
