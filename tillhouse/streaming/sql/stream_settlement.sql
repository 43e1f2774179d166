-- uses: settlement_report
SELECT * FROM settlement_report
