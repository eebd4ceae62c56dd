-- Each non-null feature value of each customer, before and after trimming.
UNPIVOT (
    SELECT unnest(if(removed_by IS NULL, ['all', 'trimmed'], ['all'])) AS stage, customer_id,
           recency::DOUBLE AS recency, frequency::DOUBLE AS frequency, monetary_value
    FROM {{trimming_passes}}
) ON recency, frequency, monetary_value INTO NAME feature VALUE x
