SELECT row_number() OVER (ORDER BY window_start DESC, t.sales DESC NULLS LAST, country) AS row_no,
    country, if(isnan(sales), 'NaN', replace(format('{:,.2f}', sales), 'inf', '∞')) AS sales,
    format('{:,}', orders) AS orders, window_start AS "start", window_end AS "end"
FROM sliding_totals_restart t
