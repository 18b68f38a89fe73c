FROM labelled_collections QUALIFY dense_rank() OVER (PARTITION BY datasource, hhid
    ORDER BY as_day(dateofcollection)) <= 3
