"""Every query that SQL can state is checked against its SQL statement run by DuckDB over
the same Parquet tables: on the smallest scale and on the odd tables, which carry nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir, duck
from tessera.plans import auction, credit, housing, retail, sequences

PAIRS = [
    (auction.buyer_invoices, auction.BUYER_INVOICES_SQL),
    (auction.seller_invoices, auction.SELLER_INVOICES_SQL),
    (auction.invoice_lines_json, auction.INVOICE_LINES_JSON_SQL),
    (auction.last_bid, auction.LAST_BID_SQL),
    (auction.validate_bids, auction.VALIDATE_BIDS_SQL),
    (auction.bid_intake, auction.BID_INTAKE_SQL),
    (auction.settle_lots, auction.SETTLE_LOTS_SQL),
    (auction.auction_close, auction.AUCTION_CLOSE_SQL),
    (auction.lot_details, auction.LOT_DETAILS_SQL),
    (auction.sold_lots, auction.SOLD_LOTS_SQL),
    (auction.top_lots, auction.TOP_LOTS_SQL),
    (auction.lot_catalogue, auction.LOT_CATALOGUE_SQL),
    (auction.lot_comment_thread, auction.LOT_COMMENT_THREAD_SQL),
    (auction.lot_bid_history, auction.LOT_BID_HISTORY_SQL),
    (auction.latest_auction_lots, auction.LATEST_AUCTION_LOTS_SQL),
    (auction.lot_photo_list, auction.LOT_PHOTO_LIST_SQL),
    (auction.lot_counts, auction.LOT_COUNTS_SQL),
    (auction.trading_parties, auction.TRADING_PARTIES_SQL),
    (auction.buyer_statement, auction.BUYER_STATEMENT_SQL),
    (auction.seller_statement, auction.SELLER_STATEMENT_SQL),
    (auction.lot_activity_summary, auction.LOT_ACTIVITY_SUMMARY_SQL),
    (auction.capped_photo_sample, auction.CAPPED_SAMPLE_SQL),
    (auction.member_registration, auction.MEMBER_REGISTRATION_SQL),
    (auction.lot_listing_intake, auction.LOT_LISTING_INTAKE_SQL),
    (auction.audit_constraints, auction.AUDIT_CONSTRAINTS_SQL),
    (retail.temporal_split, retail.TEMPORAL_SPLIT_SQL),
    (retail.user_item_sets, retail.USER_ITEM_SETS_SQL),
    (retail.user_basket_stats, retail.USER_BASKET_STATS_SQL),
    (retail.item_velocity, retail.ITEM_VELOCITY_SQL),
    (retail.user_commodity_quantity, retail.USER_COMMODITY_QUANTITY_SQL),
    (retail.first_purchase_attributes, retail.FIRST_PURCHASE_ATTRIBUTES_SQL),
    (retail.interaction_matrix, retail.INTERACTION_MATRIX_SQL),
    (retail.top_items, retail.TOP_ITEMS_SQL),
    (retail.fold_long_tail, retail.FOLD_LONG_TAIL_SQL),
    (retail.popular_recommendations, retail.POPULAR_RECOMMENDATIONS_SQL),
    (retail.cold_users, retail.COLD_USERS_SQL),
    (retail.dense_index, retail.DENSE_INDEX_SQL),
    (retail.cosine_neighbors, retail.COSINE_NEIGHBORS_SQL),
    (retail.recommend_top5, retail.RECOMMEND_TOP5_SQL),
    (credit.ratio_features, credit.RATIO_FEATURES_SQL),
    (credit.log_features, credit.LOG_FEATURES_SQL),
    (credit.map_contract_values, credit.MAP_VALUES_SQL),
    (credit.fill_constant, credit.FILL_CONSTANT_SQL),
    (credit.cross_category_status, credit.CROSS_CATEGORY_SQL),
    (credit.median_impute, credit.MEDIAN_IMPUTE_SQL),
    (credit.standardize_columns, credit.STANDARDIZE_COLUMNS_SQL),
    (credit.group_signal_ratio, credit.GROUP_SIGNAL_RATIO_SQL),
    (credit.factorize_levels, credit.FACTORIZE_LEVELS_SQL),
    (credit.mean_target_encoding, credit.MEAN_TARGET_ENCODING_SQL),
    (credit.backward_difference_encoding, credit.BACKWARD_DIFFERENCE_ENCODING_SQL),
    (credit.beta_encoding, credit.BETA_ENCODING_SQL),
    (credit.woe_encoding, credit.WOE_ENCODING_SQL),
    (credit.one_hot_encoding, credit.ONE_HOT_ENCODING_SQL),
    (credit.history_rollup, credit.HISTORY_ROLLUP_SQL),
    (credit.covered_rows, credit.COVERED_ROWS_SQL),
    (credit.uncovered_bureau_keys, credit.UNCOVERED_BUREAU_KEYS_SQL),
    (credit.common_keys, credit.COMMON_KEYS_SQL),
    (credit.fold_assignment, credit.FOLD_ASSIGNMENT_SQL),
    (housing.listing_bins, housing.LISTING_BINS_SQL),
    (housing.district_medians, housing.DISTRICT_MEDIANS_SQL),
    (housing.frequency_encoding, housing.FREQUENCY_ENCODING_SQL),
    (housing.median_target_encoding, housing.MEDIAN_TARGET_ENCODING_SQL),
    (housing.select_features, housing.SELECT_FEATURES_SQL),
    (housing.random_split, housing.RANDOM_SPLIT_SQL),
    (housing.listing_cleaning, housing.LISTING_CLEANING_SQL),
    (sequences.label_changes, sequences.LABEL_CHANGES_SQL),
    (sequences.trigger_captures, sequences.TRIGGER_CAPTURES_SQL),
    (sequences.gesture_journal, sequences.GESTURE_JOURNAL_SQL),
    (sequences.format_prompts, sequences.FORMAT_PROMPTS_SQL),
    (sequences.conversation_context, sequences.CONVERSATION_CONTEXT_SQL),
]

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, folder, query, sql):
    path, con = folder
    assert_same(query(spark, path), con, sql)
