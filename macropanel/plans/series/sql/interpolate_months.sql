SELECT entity_id, series_id, month,
       if(month = month_before, value_before,
          value_before + (value_after - value_before) * date_diff('month', month_before, month)
                         / date_diff('month', month_before, month_after)) AS value,
       month <> month_before AS interpolated
FROM {{bracketed_months}}
