-- uses: conform_schema
SELECT line_id, problem FROM conform_schema WHERE problem IN ('no_restaurant', 'no_user')
